"""Saving labelled splits as files and reading them back with a declared schema.

Parquet (the default) round-trips every value exactly: null stays null and
apart from the text ``NA`` or the empty string, text keeps its blanks,
quotes and non-ASCII letters, and timestamps stay UTC instants.

CSV is offered for exchange with text tools.  There a null is written as the
NUL character and an empty string as ``""``; fields keep their blanks (the
writer trims nothing), quotes are doubled and timestamps carry microseconds
and their offset.  Text that itself is a lone NUL character would read back
as null.

Files are written partitioned by ``split`` and marked complete only after
every file is committed, so a stopped job never leaves files that look
complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar import session

SPLIT_FILE_SCHEMA = ("rating_id long, user_id long, item_id long, rating double, "
                     "rated_at timestamp, title string, genres string, split string")
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV = {"quote": '"', "escape": '"', "timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8",
        "nullValue": "\u0000", "header": False}


def _columns() -> list[str]:
    return [c.split()[0] for c in SPLIT_FILE_SCHEMA.split(", ")]


def save_splits(df: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write labelled rows (the columns of ``SPLIT_FILE_SCHEMA``) into a new
    attempt folder under ``folder``, one sub-folder per split, then a marker
    naming it.  Existing files are never overwritten."""
    data = f"{folder}/data-{session.attempt_id()}"
    writer = df.select(*_columns()).write.mode("errorifexists").partitionBy("split")
    if fmt == "csv":
        writer.options(**_CSV).option("ignoreLeadingWhiteSpace", False) \
            .option("ignoreTrailingWhiteSpace", False).csv(data)
    elif fmt == "parquet":
        writer.parquet(data)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    session.mark_complete(df.sparkSession, folder, f"labelled splits ({fmt})", data)


def load_splits(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Read splits written by ``save_splits`` with the declared schema."""
    data = session.completed_path(spark, folder)
    if data is None:
        raise FileNotFoundError(f"no complete saved splits at {folder}")
    reader = spark.read.schema(SPLIT_FILE_SCHEMA)
    if fmt == "csv":
        return reader.options(**_CSV).option("multiLine", True).option("mode", "FAILFAST").csv(data)
    return reader.parquet(data)
