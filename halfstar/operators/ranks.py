"""Order statistics and pair counts of large groups, without sorting a group in one task.

Values are first counted per bin, a fixed range of values.  Running totals over the
bins say which bin holds what is looked for, and only the rows of a bin are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bins of one unit: at this width a group of a billion ratings has some ten
# thousand rows in a bin.
BINS = 1 << 14


def _bin(value: str | Column) -> Column:
    return F.floor((F.col(value) if isinstance(value, str) else value) * BINS)


def smallest(rows: DataFrame, group: str, value: str, rank: Column) -> DataFrame:
    """The ``rank``-th smallest ``value`` of each group: ``group``, ``m`` (its rows) and
    ``value``, null if ``rank``, an expression over ``m``, exceeds ``m``.

    Groups must not be null."""
    counts = rows.groupBy(group, _bin(value).alias("bin")).agg(F.count("*").alias("n"))
    of_group = Window.partitionBy(group)
    upto = F.sum("n").over(of_group.orderBy("bin"))
    placed = counts.withColumns({"m": F.sum("n").over(of_group), "upto": upto}).withColumn("rank", rank)
    holder = placed.where((F.col("rank") > F.col("upto") - F.col("n")) & (F.col("rank") <= F.col("upto"))) \
        .select(group, "bin", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))
    found = rows.select(group, value, _bin(value).alias("bin")).join(F.broadcast(holder), [group, "bin"]) \
        .withColumn("at", F.row_number().over(Window.partitionBy(group, "bin").orderBy(value))) \
        .where(F.col("at") == F.col("rank")).select(group, value)
    sizes = placed.groupBy(group).agg(F.first("m").alias("m"))
    return sizes.join(found, group, "left").select(group, "m", value)


def _counts(values: list[float]) -> list[str]:
    return [f"c{i}" for i in range(len(values))]


def _lower_before(columns: list[str], before: Window) -> Column:
    """Pairs of a row's members with lower-valued members of earlier rows."""
    pairs, lower = F.lit(0.0), F.lit(0.0)
    for c in columns:
        pairs = pairs + F.col(c) * lower
        lower = lower + F.coalesce(F.sum(c).over(before), F.lit(0))
    return pairs


def ordered_pairs(rows: DataFrame, user: str, actual: str, predicted: str, values: list[float]) -> DataFrame:
    """How far the order of predictions agrees with the order of actual values.

    A pair is two rows of one user with different actual values, all of which are
    in ``values`` (ascending).  Returns per user ``n`` rows, ``n_pairs`` and
    ``agreement``: the share of pairs whose predictions are in the same order, a
    pair of predictions equal to 9 decimals counting half; null without pairs.

    No pair is listed.  Rows are counted per user, prediction and actual value;
    running counts give the pairs within a bin of predictions, then those between
    a user's bins, so one user's rows are spread over as many tasks as bins.
    """
    c = _counts(values)
    p = F.round(predicted, 9)
    equal = rows.groupBy(user, _bin(p).alias("bin"), p.alias("p")) \
        .agg(*[F.count_if(F.col(actual) == v).alias(name) for name, v in zip(c, values)])
    earlier = (Window.unboundedPreceding, -1)
    ties, lower = F.lit(0.0), F.lit(0)
    for name in c:
        ties, lower = ties + F.col(name) * lower, lower + F.col(name)
    in_bin = Window.partitionBy(user, "bin").orderBy("p").rowsBetween(*earlier)
    bins = equal.withColumn("won", _lower_before(c, in_bin) + ties / 2) \
        .groupBy(user, "bin").agg(F.sum("won").alias("won"), *[F.sum(name).alias(name) for name in c])
    between = Window.partitionBy(user).orderBy("bin").rowsBetween(*earlier)
    totals = bins.withColumn("won", F.col("won") + _lower_before(c, between)) \
        .groupBy(user).agg(F.sum("won").alias("won"), *[F.sum(name).alias(name) for name in c])
    n, pairs = F.lit(0).cast("long"), F.lit(0).cast("long")
    for name in c:
        pairs, n = pairs + F.col(name) * n, n + F.col(name)
    return totals.select(user, n.alias("n"), pairs.alias("n_pairs"),
                         F.when(pairs > 0, F.col("won") / pairs).alias("agreement"))
