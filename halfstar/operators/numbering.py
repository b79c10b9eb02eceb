"""Consecutive numbers for the rows of large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar import session


def numbered(rows: DataFrame, name: str, order: list[str]) -> DataFrame:
    """``rows`` with ``name`` = 1, 2, 3, ... in ``order``, without one task that
    sees all rows: they are sorted in ranges, and each range starts where the
    ranges before it end."""
    folder = session.fresh_folder(rows.sparkSession, "numbered")
    rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(folder)
    placed = rows.sparkSession.read.parquet(folder).withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_range").agg(F.count("*").alias("_n")) \
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return placed.join(F.broadcast(starts), "_range") \
        .withColumn(name, F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1) \
        .drop("_at", "_range", "_start")
