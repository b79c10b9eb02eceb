"""Repeatable stratified hold-out splits and the coverage repair.

A split is defined by the data alone, never by partitioning or row order:

* strata come from the exact quartiles of a stratifier (linear interpolation
  between order statistics); a row's stratum is the number of cut points
  ``q1..q3`` it lies above, counting only cut points that rise;
* within a stratum of ``n`` rows, rows are ordered by the lowercase hex MD5
  of ``'<seed>:<id>'`` and then by id, and the first ``ceil(n * percent / 100)``
  rows are drawn.

Drawing the first ``k`` rows needs only the ``k``-th smallest draw key of
each stratum: every row at or below it is drawn.  That cut-off is found by
counting rows per hash prefix, locating the prefix bucket that holds the
``k``-th row, and ranking only the rows of that bucket.  The full table is never sorted, no window runs
over a whole stratum, and labelling is a map-only comparison against at most
four literal cut-offs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.columns import draw_hash
from halfstar.session import lookup

QUARTILES = (0.0, 0.25, 0.5, 0.75)
_HASH = "_draw_hash"
_BUCKET = "_draw_bucket"


def exact_quantiles(df: DataFrame, column: str, probs=QUARTILES) -> list[float | None]:
    """Exact quantiles of ``column``, interpolating linearly between order statistics.

    Rows are first counted per value (map-side, so the rows of a popular film
    are one row per task); running totals over those counts then locate the
    wanted ranks.  No task ranks rows of ``df``.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("double").alias("_v")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    upto = F.sum("_n").over(Window.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    place = [(F.col("_total") - 1) * F.lit(float(p)) for p in probs]

    def holds(rank: Column) -> Column:
        return (F.col("_upto") - F.col("_n") < rank) & (rank <= F.col("_upto"))

    at = [F.max(F.when(holds(F.floor(h) + 1), F.col("_v"))) for h in place]
    after = [F.max(F.when(holds(F.least(F.floor(h) + 2, F.col("_total"))), F.col("_v"))) for h in place]
    row = counts.withColumn("_total", total).withColumn("_upto", upto) \
        .agg(F.max("_total"), *at, *after).first()
    n, low, high = row[0], row[1:len(probs) + 1], row[len(probs) + 1:]
    if n is None:
        return [None] * len(probs)
    return [a + ((n - 1) * p - int((n - 1) * p)) * (b - a) for p, a, b in zip(probs, low, high)]


def stratum_of(y: str | Column, cuts: list[float]) -> Column:
    """Number of rising cut points ``q1..q3`` strictly below ``y``."""
    y = F.col(y).cast("double") if isinstance(y, str) else y.cast("double")
    expr = F.lit(0)
    for k in range(1, len(cuts)):
        if cuts[k] is not None and cuts[k - 1] is not None and cuts[k] > cuts[k - 1]:
            expr = expr + F.when(y > F.lit(cuts[k]), 1).otherwise(0)
    return expr.cast("int")


@dataclass(frozen=True)
class Cutoff:
    stratum: int
    n: int
    k: int
    hash: str | None
    key: int | None


def first_prefix_length(n_rows: int) -> int:
    """Hex digits of the first bucket level: about ``sqrt(n)`` buckets, so the
    bucket count table and the one bucket ranked at the end are both near
    ``sqrt(n)`` rows (1.4 million at two trillion rows)."""
    length = 1
    while 16 ** length * 16 ** length < n_rows and length < 12:
        length += 1
    return length


def find_cutoffs(keyed: DataFrame, stratum: str, key: str, percent: int
                 ) -> tuple[dict[int, tuple[int, int]], dict[int, tuple[str, int]]]:
    """Stratum sizes and quotas ``ceil(n * percent / 100)``, and the ``k``-th
    smallest ``(hash, key)`` of each stratum where ``k`` is its quota.

    Rows are counted per hash prefix; only the bucket that holds the ``k``-th
    row is ranked.  Hashes are uniform, so that bucket has about ``sqrt(n)``
    rows at any size.  At most one row per stratum reaches the driver.
    """
    prefix_len = first_prefix_length(keyed.count())
    counts = (keyed.groupBy(stratum, F.substring(_HASH, 1, prefix_len).alias(_BUCKET))
              .agg(F.count(F.lit(1)).alias("_n")))
    total = F.sum("_n").over(Window.partitionBy(stratum))
    upto = F.sum("_n").over(Window.partitionBy(stratum).orderBy(_BUCKET)
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (counts.withColumn("_total", total).withColumn("_upto", upto)
             .withColumn("_need", F.floor((F.col("_total") * F.lit(percent) + F.lit(99)) / F.lit(100)))
             .where((F.col("_upto") - F.col("_n") < F.col("_need")) & (F.col("_need") <= F.col("_upto")))
             .select(stratum, _BUCKET, (F.col("_need") - (F.col("_upto") - F.col("_n"))).alias("_rank"),
                     "_total", "_need").collect())
    sizes = {r[0]: (int(r["_total"]), int(r["_need"])) for r in found}
    if not found:
        return sizes, {}
    cond = F.lit(False)
    for r in found:
        cond = cond | ((F.col(stratum) == r[0]) & F.startswith(F.col(_HASH), F.lit(r[_BUCKET])))
    rank_of = F.create_map(*[x for r in found for x in (F.lit(r[0]), F.lit(int(r["_rank"])))])
    w = Window.partitionBy(stratum).orderBy(_HASH, key)
    rows = (keyed.where(cond)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == rank_of[F.col(stratum)])
            .select(stratum, _HASH, key)
            .collect())
    return sizes, {r[0]: (r[1], int(r[2])) for r in rows}


def draw_stratified(df: DataFrame, *, stratum: str, key: str, percent: int, seed: int,
                    flag: str = "candidate") -> tuple[DataFrame, list[Cutoff]]:
    """Flag the first ``ceil(n * percent / 100)`` rows of each stratum in draw order.

    ``key`` must be unique.  Returns the rows with ``flag`` added and the
    per-stratum cut-offs.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be in 1..100")
    keyed = df.withColumn(_HASH, draw_hash(seed, key))
    sizes, cut = find_cutoffs(keyed, stratum, key, percent)
    # Rows of equal hash have the same key, so one comparison decides and a row is hashed once for it.
    last = F.coalesce(*[F.when(F.col(stratum) == s, F.lit(h)) for s, (h, _) in cut.items()], F.lit(""))
    drawn = F.col(_HASH) <= last
    cutoffs = [Cutoff(s, sizes[s][0], sizes[s][1], *cut.get(s, (None, None))) for s in sorted(sizes)]
    return keyed.withColumn(flag, drawn).drop(_HASH), cutoffs


def repair_coverage(drawn: DataFrame, *, flag: str = "candidate",
                    keys: tuple[str, ...] = ("user_id", "item_id"),
                    save: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """Send back drawn rows whose key value occurs in no undrawn row.

    One pass, checked against the undrawn rows as they were before any row
    moved.  Adds ``<key-stem>_unseen`` flags and ``split`` ('dev' or 'val').
    The distinct keys of the undrawn rows are aggregated map-side first, so a
    hot key (a guest account, a blockbuster) is one row before any shuffle;
    the left joins then touch only the drawn rows.  ``save`` may write a table
    (given a name) and read it back: joined to saved keys, Spark can split the
    rows of a hot key over several tasks, which it can't above an aggregate.
    """
    kept = drawn.where(~F.col(flag))
    held = drawn.where(F.col(flag))
    unseen_cols = []
    for k in keys:
        name = k.replace("_id", "") + "_unseen"
        seen = lookup(save(kept.select(k).distinct(), f"known-{k}")).withColumn("_seen_" + k, F.lit(True))
        held = held.join(seen, k, "left") \
            .withColumn(name, F.col("_seen_" + k).isNull()).drop("_seen_" + k)
        unseen_cols.append(name)
    moved = F.lit(False)
    for c in unseen_cols:
        moved = moved | F.col(c)
    held = held.withColumn("split", F.when(moved, "dev").otherwise("val"))
    kept = kept.select("*", *[F.lit(False).alias(c) for c in unseen_cols],
                       F.lit("dev").alias("split"))
    return kept.unionByName(held)


def stratified_split(df: DataFrame, *, by: str, key: str, percent: int, seed: int,
                     stratum: str = "stratum", flag: str = "candidate") -> tuple[DataFrame, list[float]]:
    """Strata from the exact quartiles of ``by``, then the seeded draw of
    ``ceil(n * percent / 100)`` rows per stratum.  Returns the rows with
    ``stratum`` and ``flag`` added, and the quartile cut points."""
    cuts = exact_quantiles(df, by)
    strat = df.withColumn(stratum, stratum_of(by, cuts))
    drawn, _ = draw_stratified(strat, stratum=stratum, key=key, percent=percent, seed=seed, flag=flag)
    return drawn, cuts
