"""Column profiles and per-key summaries.

Exact distinct counts come from one aggregate a column, of its own type: a task
holds the distinct values of one column of its rows at a time, never those of all
columns, and each column costs a single shuffle of its distinct values.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.functions.columns import epoch_seconds


def sql_type(dt: T.DataType) -> str:
    return {T.LongType(): "bigint", T.IntegerType(): "int", T.DoubleType(): "double",
            T.TimestampType(): "timestamp", T.StringType(): "string",
            T.BooleanType(): "boolean", T.DateType(): "date"}.get(dt, dt.simpleString())


def _profile(df: DataFrame, *measures: Callable[[T.StructField], Column]) -> DataFrame:
    """One row per column: ``column``, ``type``, ``n_rows``, ``n_null``, ``n_distinct``
    (non-null values) and ``measures`` over its distinct ``value``s."""
    def of(f: T.StructField, pos: int) -> DataFrame:
        values = df.groupBy(F.col(f"`{f.name}`").alias("value")).agg(F.count("*").alias("n"))
        return values.agg(F.lit(pos).alias("pos"), F.lit(f.name).alias("column"), F.lit(sql_type(f.dataType)).alias("type"),
                          F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                          F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
                          F.count("value").alias("n_distinct"), *[m(f) for m in measures])

    return reduce(DataFrame.unionByName, [of(f, pos) for pos, f in enumerate(df.schema.fields)]).orderBy("pos").drop("pos")


def numeric_profile(df: DataFrame) -> DataFrame:
    """Per column: type, rows, nulls, distinct non-null values, min and max as
    doubles (timestamps as seconds since 1970-01-01 UTC, fraction kept)."""
    def as_double(f: T.StructField) -> Column:
        return epoch_seconds("value") if isinstance(f.dataType, T.TimestampType) else F.col("value").cast("double")

    return _profile(df, lambda f: F.min(as_double(f)).alias("min_value"), lambda f: F.max(as_double(f)).alias("max_value"))


def text_profile(df: DataFrame) -> DataFrame:
    """Per column: type, rows, nulls and distinct values with null counted as
    one more value when present.  Texts are compared exactly, so case, blanks
    and Unicode form count."""
    return _profile(df).withColumn("n_distinct", F.col("n_distinct") + (F.col("n_null") > 0).cast("long"))


def genres_state(genres: str | Column) -> Column:
    """'null', 'empty', 'placeholder' ('(none)'), 'irregular' or 'ok'.

    Irregular: split at '|', some part is empty, begins or ends with a blank,
    begins with a lower-case letter, or the parts are not in strictly
    ascending code-point order (UTF-8 byte order is code-point order).
    """
    g = F.col(genres) if isinstance(genres, str) else genres
    parts = F.split(g, r"\|", -1)
    bad_part = F.exists(parts, lambda p: (p == "") | p.startswith(" ") | p.endswith(" ")
                        | p.rlike(r"^\p{Ll}"))
    unordered = F.exists(F.sequence(F.lit(2), F.greatest(F.size(parts), F.lit(2))),
                         lambda i: (i <= F.size(parts))
                         & (F.try_element_at(parts, i - 1) >= F.try_element_at(parts, i)))
    return (F.when(g.isNull(), "null").when(g == "", "empty").when(g == "(none)", "placeholder")
            .when(bad_part | unordered, "irregular").otherwise("ok"))
