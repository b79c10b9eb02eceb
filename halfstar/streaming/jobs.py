"""The streaming jobs, each a function of ``(spark, data_dir)`` that runs the
stream over everything that has arrived and returns the job's result table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar import session
from halfstar.functions.columns import is_half_star, utc_day
from halfstar.operators.cleaning import unusable_reason
from halfstar.operators.model import AdditiveModel, fit_statistics_from_counts
from halfstar.plans.data import FINAL_LAM_UG, FINAL_LAM_USER, RatingData
from halfstar.plans.ingest import INGEST_RATING_LINES_SQL, SCORE_RATING_BATCH_SQL, score_batch
from halfstar.plans.sql_parts import USABLE_CTE, model_cte
from halfstar.sources import rating_lines as rl
from halfstar.sources import tables
from halfstar.streaming.common import Snapshots, run_until_caught_up, table_stream, written_once

LATE_DAYS = 30
ENTRY_SCHEMA = "effect string, item_id long, user_id long, genres string, value double, n long"


# Progress and outputs of a stream live under its name and this version.  They
# survive code changes; raise the version only when stored state can't be read on.
STREAM_VERSION = 2


def _folder(spark: SparkSession, name: str, data_dir: str) -> str:
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:20]
    return f"{session.work_root(spark)}/{name}/v{STREAM_VERSION}-{source}"


# -- ingest ------------------------------------------------------------------------

def stream_ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines parsed as they arrive, parsed rows and quarantined lines
    appended to one file sink partitioned by ``outcome``.

    The job keeps no state: ``(file_name, line_no)`` identifies a line, the
    source's log reads every landed file once, and the sink's commit log
    makes each micro-batch's output appear exactly once across restarts.
    """
    out = _folder(spark, "stream_ingest_rating_lines", data_dir)
    lines = table_stream(spark, data_dir, "rating_lines")
    parsed = rl.parse_lines(lines, "file_name", "line_no").withColumn(
        "outcome", F.when(F.col("reason").isNull(), "parsed").otherwise("quarantined"))
    writer = parsed.writeStream.format("parquet").partitionBy("outcome").option("path", out + "/sink")
    run_until_caught_up(writer, out + "/checkpoint")
    sink = spark.read.parquet(out + "/sink")
    return rl.parsed_rows(sink.where(F.col("outcome") == "parsed"), "file_name", "line_no")


# -- dedupe --------------------------------------------------------------------------

def stream_dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rating events, each ``rating_id`` appended once however late
    its copies arrive; unusable events go to the quarantine partition once."""
    out = _folder(spark, "stream_dedupe_ratings", data_dir)
    events = table_stream(spark, data_dir, "ratings").dropDuplicates(["rating_id"])
    labelled = events.withColumn("reason", unusable_reason()).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "usable").otherwise("quarantined"))
    writer = labelled.writeStream.format("parquet").partitionBy("outcome").option("path", out + "/sink")
    run_until_caught_up(writer, out + "/checkpoint")
    sink = spark.read.parquet(out + "/sink")
    return sink.where(F.col("outcome") == "usable").select(
        "rating_id", "user_id", "item_id", "rating", "rated_at", "received_at")


def _usable_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``columns`` of each usable event, once per ``rating_id``; others are not shuffled."""
    return table_stream(spark, data_dir, "ratings").where(is_half_star("rating")) \
        .select("rating_id", *columns).dropDuplicates(["rating_id"])


# -- running film statistics -----------------------------------------------------------

ITEM_STATS_SCHEMA = "item_id long, n long, rating_sum double, last_rated_at timestamp"


def stream_item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-film counts, sums, means and latest rating time, kept current as
    ratings stream in.  Spark's state holds one aggregate per film; each batch
    emits the films it changed and a new complete snapshot is published."""
    out = _folder(spark, "stream_item_rating_stats", data_dir)
    snaps = Snapshots(spark, out + "/snapshots", ITEM_STATS_SCHEMA)
    agg = _usable_events(spark, data_dir, "item_id", "rating", "rated_at").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"),
        F.max("rated_at").alias("last_rated_at"))

    def publish(updates: DataFrame, batch_id: int) -> None:
        updates = written_once(updates, out + "/updates")
        prev = snaps.read_or_empty(before=batch_id)
        merged = prev.join(updates.select("item_id"), "item_id", "left_anti") \
            .unionByName(updates.select("item_id", "n", "rating_sum", "last_rated_at"))
        snaps.write(merged, batch_id)

    writer = agg.writeStream.outputMode("update").foreachBatch(publish)
    run_until_caught_up(writer, out + "/checkpoint")
    return snaps.read_or_empty().select(
        "item_id", "n", "rating_sum", (F.col("rating_sum") / F.col("n")).alias("mean_rating"),
        "last_rated_at")


# -- daily volume with late data ----------------------------------------------------------

OPEN_DAYS_SCHEMA = "day date, n long, rating_sum double, progress timestamp"
TOO_LATE_SCHEMA = ("rating_id long, user_id long, item_id long, rating double, rated_at timestamp, "
                   "received_at timestamp")


def stream_daily_rating_volume(spark: SparkSession, data_dir: str,
                               late_days: int = LATE_DAYS) -> DataFrame:
    """Usable ratings per UTC day of rating time, counting events that arrive
    up to ``late_days`` after they were made (by their own clock); later ones
    go to a side table.

    Only days that can still change are kept in the open-days snapshot: once
    arrival time has passed a day's end by ``late_days``, no event arriving
    in order can still count for it, so its total moves to the append-only
    closed-days table and leaves the state.  An event that arrives out of
    order for a closed day is not lost: its count is appended to the closed
    table as a delta, and the result sums the deltas per day.  Re-delivered
    copies are dropped by a de-duplication on ``rating_id``.
    """
    out = _folder(spark, "stream_daily_rating_volume", data_dir)
    open_days = Snapshots(spark, out + "/open", OPEN_DAYS_SCHEMA)
    closed_days = Snapshots(spark, out + "/closed", "day date, n long, rating_sum double")
    set_aside = Snapshots(spark, out + "/too_late", TOO_LATE_SCHEMA)
    day_us = 86_400_000_000  # elapsed time: a clock change in the session's zone moves nothing
    events = _usable_events(spark, data_dir, "user_id", "item_id", "rating", "rated_at", "received_at")

    def step(batch: DataFrame, batch_id: int) -> None:
        too_late = F.unix_micros("received_at") - F.unix_micros("rated_at") > late_days * day_us
        batch = written_once(
            batch.select("rating_id", "user_id", "item_id", "rating", "rated_at", "received_at"), out + "/batches")
        set_aside.write(batch.where(too_late), batch_id)
        counted = batch.where(~too_late).groupBy(utc_day("rated_at").alias("day")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"))
        prev = open_days.read_or_empty(before=batch_id)
        progress = (prev.select("progress")
                    .unionByName(batch.select(F.col("received_at").alias("progress")))
                    .agg(F.max("progress")).first()[0])
        merged = (prev.select("day", "n", "rating_sum").unionByName(counted)
                  .groupBy("day").agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum")))
        if progress is None:
            closing = F.lit(False)
        else:
            closing = (F.unix_date("day").cast("long") + 1 + late_days) * day_us <= F.unix_micros(F.lit(progress))
        closed_days.write(merged.where(closing), batch_id)
        open_days.write(merged.where(~closing).withColumn("progress", F.lit(progress).cast("timestamp")),
                        batch_id)

    run_until_caught_up(events.writeStream.foreachBatch(step), out + "/checkpoint")
    days = open_days.read_or_empty().select("day", "n", "rating_sum").unionByName(closed_days.read_all())
    totals = days.groupBy("day").agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum"))
    return totals.select("day", "n", (F.col("rating_sum") / F.col("n")).alias("mean_rating"))


def stream_too_late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable events the daily-volume stream set aside because they
    arrived more than 30 days after they were made (by their own clock);
    runs that stream first, which resumes from its checkpoint."""
    stream_daily_rating_volume(spark, data_dir)
    out = _folder(spark, "stream_daily_rating_volume", data_dir)
    return Snapshots(spark, out + "/too_late", TOO_LATE_SCHEMA).read_all()


# -- scoring against a fixed model -------------------------------------------------------

def stream_score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines scored as they arrive against the final model, which is
    loaded once from its saved tables and joined to each micro-batch (a
    stream-static join; no state is kept)."""
    data = RatingData(spark, data_dir)
    model = AdditiveModel.load(spark, data.saved_final_model())
    out = _folder(spark, "stream_score_ratings", data_dir)
    lines = table_stream(spark, data_dir, "rating_lines")
    parsed = rl.parsed_rows(rl.parse_lines(lines, "file_name", "line_no"), "file_name", "line_no")
    scored = score_batch(model, parsed, data.titles())
    writer = scored.writeStream.format("parquet").option("path", out + "/sink")
    run_until_caught_up(writer, out + "/checkpoint")
    return spark.read.parquet(out + "/sink")


# -- model refresh ----------------------------------------------------------------------------

COUNTS_SCHEMA = "user_id long, item_id long, n long, rating_sum double"


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The additive model (shrinkage 5 and 5) kept equal to a fresh fit on
    every usable rating received so far.

    Each micro-batch appends its ratings collapsed to
    ``(user_id, item_id) -> (n, rating_sum)`` as a delta.  Once the stream has
    caught up, the deltas are summed, joined to the catalogue as it is now, and
    one complete model version is published.  A new rating moves the global
    mean and its film's mean, which moves every cell holding that film, so an
    exact refresh reads all collapsed counts; it never rewrites them.
    """
    out = _folder(spark, "stream_model_refresh", data_dir)
    deltas = Snapshots(spark, out + "/counts", COUNTS_SCHEMA)
    models = Snapshots(spark, out + "/models", ENTRY_SCHEMA)

    def collect(batch: DataFrame, batch_id: int) -> None:
        deltas.write(batch.groupBy("user_id", "item_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum")), batch_id)

    run_until_caught_up(_usable_events(spark, data_dir, "user_id", "item_id", "rating").writeStream.foreachBatch(collect),
                        out + "/checkpoint")
    titles = tables.titles(spark, data_dir).select("item_id", "genres")
    counts = written_once(
        deltas.read_all().groupBy("user_id", "item_id")
        .agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum"))
        .join(titles, "item_id", "left"), out + "/summed")
    if counts.isEmpty():
        return models.read_or_empty()
    model = fit_statistics_from_counts(counts).model(FINAL_LAM_USER, FINAL_LAM_UG)
    models.write(model.entries(), models.next_version())
    return models.read_or_empty()


# -- reference SQL (DuckDB) of each job's final result -------------------------------------

STREAM_INGEST_RATING_LINES_SQL = INGEST_RATING_LINES_SQL
STREAM_SCORE_RATINGS_SQL = SCORE_RATING_BATCH_SQL

STREAM_DEDUPE_RATINGS_SQL = "WITH " + USABLE_CTE + """
SELECT rating_id, user_id, item_id, rating, rated_at, received_at FROM usable
"""

STREAM_ITEM_RATING_STATS_SQL = "WITH " + USABLE_CTE + """
SELECT item_id, count(*) AS n, sum(rating) AS rating_sum, avg(rating) AS mean_rating,
       max(rated_at) AS last_rated_at
FROM usable GROUP BY item_id
"""

STREAM_DAILY_RATING_VOLUME_SQL = "WITH " + USABLE_CTE + """
SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, avg(rating) AS mean_rating
FROM usable WHERE received_at <= rated_at + INTERVAL 30 DAY GROUP BY 1
"""

STREAM_TOO_LATE_RATINGS_SQL = "WITH " + USABLE_CTE + """
SELECT rating_id, user_id, item_id, rating, rated_at, received_at
FROM usable WHERE received_at > rated_at + INTERVAL 30 DAY
"""

STREAM_MODEL_REFRESH_SQL = "WITH " + USABLE_CTE + model_cte("fm", "rated", 5, 5) + """
SELECT 'mean' AS effect, NULL::BIGINT AS item_id, NULL::BIGINT AS user_id, NULL::VARCHAR AS genres,
       mu AS value, n FROM fm_mu
UNION ALL SELECT 'item', item_id, NULL, NULL, b_item, n FROM fm_item
UNION ALL SELECT 'user', NULL, user_id, NULL, b_user, n FROM fm_user
UNION ALL SELECT 'user_genre', NULL, user_id, genres, b_ug, n FROM fm_cell
"""
