"""Readers for raw ``::``-delimited files as exported: ``ratings.dat`` lines
``user::film::stars::epoch`` and ``movies.dat`` lines ``film::title::genres``.

Both are read with ``spark.read.text`` (splittable, one row per line) and
parsed with the same column expressions as the rating tables, so a bad line
is quarantined with a reason instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources import rating_lines as rl
from halfstar.sources.archives import parse_title_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line`` of every line of the text files under ``path``.

    Lines are split at line feeds only, so a carriage return stays in its
    line and is dropped by the parsers.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))


def read_ratings_dat(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parsed ratings ``file_name, user_id, item_id, rating, rated_at`` and the
    quarantined lines ``file_name, line, reason`` of the files under ``path``."""
    parsed = rl.parse_lines(read_lines(spark, path), "file_name")
    return rl.parsed_rows(parsed, "file_name"), rl.quarantined_rows(parsed, "file_name")


def read_movies_dat(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue rows ``item_id, title, genres`` of the files under ``path``;
    each line is split at its first two ``::``, the rest being the genres."""
    lines = read_lines(spark, path).withColumnRenamed("file_name", "archive_name") \
        .withColumn("line_no", F.lit(None).cast("long"))
    return parse_title_lines(lines).select("item_id", "title", "genres")
