"""Bounded-memory approximate summaries built on Spark's sketch aggregates.

* distinct counts: Theta sketches (exact while a column holds fewer distinct
  values than the sketch's nominal entries, relative error about
  ``1/sqrt(2**lg_entries)`` beyond); duplicates never change them;
* quantiles: ``percentile_approx`` (rank error at most ``1/accuracy`` of the
  row count, answers are values of the data), then one counting pass that
  picks, between each answer and the value below it, the one nearer the
  target rank;
* heavy hitters: ``approx_top_k`` (a frequent-items sketch with a bounded
  map), whose count error is a small fraction of the row count.

Each is a partial aggregate merged across tasks: one pass, no shuffle of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.session import literal_rows

LG_ENTRIES = 16          # 65,536 nominal entries: exact below that, ~0.4% error above
QUANTILE_ACCURACY = 10_000
TOP_K_TRACKED = 100_000


def null_safe_key(*cols: str) -> Column:
    """A 64-bit key of the values in ``cols`` in which null is a value of its own."""
    parts = [F.when(F.col(c).isNull(), F.lit(-1).cast("long")).otherwise(F.xxhash64(c)) for c in cols]
    return parts[0] if len(parts) == 1 else F.xxhash64(*parts)


def distinct_estimate(key: Column, lg_entries: int = LG_ENTRIES) -> Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(key, lg_entries)).cast("double")


def approx_quantiles(df: DataFrame, column: str, percents: list[int],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``q, value`` for each percent, ``value`` a value of ``column`` whose
    rank (rows at or below it) lies closest to ``q * n / 100``.

    A first pass sketches the quantiles (the smallest value reaching each
    target rank, up to ``n / accuracy``).  When one value holds many rows,
    the value just below it can be nearer the target, so a second pass
    counts, for each sketched value, the rows below and at it and finds the
    largest value below it; the nearer of the two is kept.  Both passes are
    single aggregates with bounded memory.
    """
    spark = df.sparkSession
    c = F.col(column)
    probs = [p / 100 for p in percents]
    sketched = df.agg(F.percentile_approx(c, probs, accuracy)).first()[0] or []
    dtype = df.schema[column].dataType.simpleString()
    if not sketched:
        return literal_rows(spark, [], f"q int, value {dtype}")
    aggs = [F.count(c).alias("n")]
    for i, v in enumerate(sketched):
        aggs += [F.max(F.when(c < F.lit(v), c)).alias(f"below{i}"),
                 F.count(F.when(c < F.lit(v), 1)).alias(f"rank_below{i}"),
                 F.count(F.when(c <= F.lit(v), 1)).alias(f"rank_at{i}")]
    row = df.agg(*aggs).first()
    out = []
    for i, (p, v) in enumerate(zip(percents, sketched)):
        target = p * row["n"] / 100
        below = row[f"below{i}"]
        keep_below = below is not None and abs(row[f"rank_below{i}"] - target) < abs(row[f"rank_at{i}"] - target)
        out.append((p, below if keep_below else v))
    return literal_rows(spark, out, f"q int, value {dtype}")


def heavy_hitters(df: DataFrame, column: str, share: float, *,
                  tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Values holding at least ``share`` of the rows, with their counts.

    A first pass sketches the ``ceil(2 / share)`` most frequent values.  The
    sketch never counts a value too low, so all values at the share are among
    them, in whatever order rows arrive.  A second pass counts these few exactly.
    """
    k = int(2 / share) + 1
    sketch = df.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k({column}, {k}, {int(tracked)})").alias("top")).first()
    return (df.where(F.col(column).isin([c["item"] for c in sketch["top"] or []]))
            .groupBy(column).agg(F.count(F.lit(1)).cast("double").alias("n_est"))
            .where(F.col("n_est") >= share * sketch["n"]))
