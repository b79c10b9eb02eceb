"""Typed readers for the rating tables.

Every table is read with an explicit schema, so no inference job runs and a
column projection or filter reaches the Parquet scan.  A table is everything
under ``<base_dir>/<name>.parquet`` and ``<base_dir>/<name>-*.parquet`` (later
drops), each a file or a folder of part files, for batch jobs and streams alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

TITLES_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATING_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RATING_ARCHIVES_SCHEMA = T.StructType([
    T.StructField("archive_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "titles": TITLES_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "rating_archives": RATING_ARCHIVES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """The path pattern of a table's files and folders."""
    return f"{base_dir.rstrip('/')}/{{{name},{name}-*}}.parquet"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, "ratings")


def titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, "titles")


def rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, "rating_lines")


def rating_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, "rating_archives")


def fingerprint(spark: SparkSession, base_dir: str, *names: str) -> list:
    """What the files behind ``names`` are: part of the key of derived tables.

    Files are told apart by path, length and modification time, so a file that
    is replaced under its old name makes a new key.  The file lists are hashed
    on the executors; one row a table comes back, however many files it has.
    """
    found = []
    for name in names:
        files = spark.read.format("binaryFile").load(table_path(base_dir, name))
        file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        count, total = files.agg(F.count("*"), F.sum(file_hash)).first()
        found.append([name, count, str(total)])
    return found
