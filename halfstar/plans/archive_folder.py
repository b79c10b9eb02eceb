"""From a folder of zip archives to rating tables and a fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar import session
from halfstar.operators.numbering import numbered
from halfstar.plans import model_jobs
from halfstar.plans.archives import archive_quarantine, merge_catalogue
from halfstar.plans.data import RatingData
from halfstar.sources import archives as arc
from halfstar.sources import rating_lines as rl


def read_archive_folder(spark: SparkSession, folder: str, received: DataFrame | None = None) -> DataFrame:
    """The zip files under ``folder``, whatever their ending, nested folders included:
    ``archive_name`` (the path below the folder), ``received_at`` and ``content``.

    ``received`` may give arrival times (``archive_name``, ``received_at``);
    without it, or for files it doesn't name, the file's own time counts.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder) \
        .select(F.substring("path", F.lit(len(root.rstrip("/")) + 2), F.length("path")).alias("archive_name"),
                F.col("modificationTime").alias("file_time"), "content")
    if received is None:
        return files.withColumnRenamed("file_time", "received_at")
    return files.join(received.select("archive_name", "received_at"), "archive_name", "left") \
        .select("archive_name", F.coalesce("received_at", "file_time").alias("received_at"), "content")


def build_rating_tables(archives: DataFrame, catalogue: DataFrame) -> str:
    """Write ``ratings``, ``titles`` and ``quarantine`` tables from ``archives``
    (``archive_name``, ``received_at``, ``content``) and return their folder.

    An event is a user, a film and a time.  Its rating comes from the last line
    that names it, its id from its place among the first lines of all events, so
    later archives change no id.
    """
    spark = archives.sparkSession
    out = session.fresh_folder(spark, "archive_tables")
    times = archives.select("archive_name", "received_at")
    arc.scan_archives(archives).write.parquet(f"{out}/scan")
    scan = spark.read.schema(arc.SCAN_SCHEMA).parquet(f"{out}/scan")
    parsed = rl.parse_lines(arc.chosen_member_lines(scan, "ratings.dat"), "archive_name", "line_no")
    archive_quarantine(scan, parsed).write.parquet(f"{out}/quarantine.parquet")
    place = F.struct("received_at", "archive_name", "line_no")
    events = rl.parsed_rows(parsed, "archive_name", "line_no").join(times, "archive_name") \
        .groupBy("user_id", "item_id", "rated_at") \
        .agg(F.min(place).alias("first"), F.max(F.struct(place.alias("at"), F.col("rating").alias("rating"))).alias("last")) \
        .select("user_id", "item_id", F.col("last.rating").alias("rating"), "rated_at",
                F.col("last.at.received_at").alias("received_at"), "first")
    numbered(events, "rating_id", ["first"]) \
        .select("rating_id", "user_id", "item_id", "rating", "rated_at", "received_at").write.parquet(f"{out}/ratings.parquet")
    updates = arc.parse_title_lines(arc.chosen_member_lines(scan, "movies.dat")).join(times, "archive_name")
    merge_catalogue(catalogue, updates).select("item_id", "title", "genres").write.parquet(f"{out}/titles.parquet")
    return out


def load_archive_folder(spark: SparkSession, folder: str, catalogue: DataFrame,
                        received: DataFrame | None = None) -> DataFrame:
    """The ratings table built from a folder of zip archives."""
    return spark.read.parquet(build_rating_tables(read_archive_folder(spark, folder, received), catalogue) + "/ratings.parquet")


def train_from_archives(spark: SparkSession, folder: str, catalogue: DataFrame,
                        received: DataFrame | None = None) -> DataFrame:
    """Dev and val RMSE after each stage of the model, from a folder of zip
    archives alone; the labelled split, the model and the stages are written."""
    tables = build_rating_tables(read_archive_folder(spark, folder, received), catalogue)
    RatingData(spark, tables).saved_final_model()
    model_jobs.evaluate_stages(spark, tables).write.parquet(f"{tables}/stages.parquet")
    return spark.read.parquet(f"{tables}/stages.parquet")
