"""Streaming jobs across stops and restarts: files land in two drops, the job
runs after each, and the final result equals the batch answer over all rows."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import compare
from halfstar.operators.cleaning import usable_ratings
from halfstar.plans.ingest import ingest_rating_lines
from halfstar.sources import tables
from halfstar.streaming import jobs


def land(src_dir: str, dst_dir: str, name: str, parts: int, part: int) -> None:
    """Copy slice ``part`` of ``parts`` of a table into the landing folder."""
    t = pq.read_table(f"{src_dir}/{name}.parquet")
    n = t.num_rows
    lo, hi = n * part // parts, n * (part + 1) // parts
    pq.write_table(t.slice(lo, hi - lo), f"{dst_dir}/{name}-{part:03d}.parquet")


@pytest.fixture()
def landing(scratch):
    src = data_dir("odd")
    shutil.copy(f"{src}/titles.parquet", f"{scratch}/titles.parquet")
    return src, scratch


def test_dedupe_resumes_without_loss_or_doubles(spark, landing):
    src, dst = landing
    land(src, dst, "ratings", 2, 0)
    first = jobs.stream_dedupe_ratings(spark, dst).count()
    land(src, dst, "ratings", 2, 1)
    got = jobs.stream_dedupe_ratings(spark, dst).toPandas()
    want = usable_ratings(tables.ratings(spark, src)).toPandas()
    assert 0 < first < len(got)
    assert compare(got, want[got.columns], ["rating_id"]) == []
    assert got.rating_id.is_unique


def test_item_stats_and_model_refresh_after_two_drops(spark, landing):
    src, dst = landing
    land(src, dst, "ratings", 2, 0)
    jobs.stream_item_rating_stats(spark, dst).count()
    jobs.stream_model_refresh(spark, dst).count()
    land(src, dst, "ratings", 2, 1)
    stats = jobs.stream_item_rating_stats(spark, dst).toPandas()
    usable = usable_ratings(tables.ratings(spark, src))
    want = usable.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"),
                                         F.avg("rating").alias("mean_rating"),
                                         F.max("rated_at").alias("last_rated_at")).toPandas()
    assert compare(stats, want[stats.columns], ["item_id"], 1e-9) == []
    model = jobs.stream_model_refresh(spark, dst).toPandas()
    from oracle import duck
    con = duck(src)
    assert compare(model, con.sql(jobs.STREAM_MODEL_REFRESH_SQL).df(), None, 1e-7) == []


def test_daily_volume_sets_aside_too_late_rows(spark, landing):
    src, dst = landing
    land(src, dst, "ratings", 3, 0)
    jobs.stream_daily_rating_volume(spark, dst).count()
    land(src, dst, "ratings", 3, 1)
    land(src, dst, "ratings", 3, 2)
    got = jobs.stream_daily_rating_volume(spark, dst).toPandas()
    from oracle import duck
    want = duck(src).sql(jobs.STREAM_DAILY_RATING_VOLUME_SQL).df()
    assert compare(got, want, ["day"], 1e-9) == []


def test_line_ingest_resumes(spark, scratch):
    src = data_dir("odd")
    land(src, scratch, "rating_lines", 2, 0)
    jobs.stream_ingest_rating_lines(spark, scratch).count()
    land(src, scratch, "rating_lines", 2, 1)
    got = jobs.stream_ingest_rating_lines(spark, scratch).toPandas()
    want = ingest_rating_lines(spark, src).toPandas()
    assert compare(got, want[got.columns], ["file_name", "line_no"]) == []
    assert not got.duplicated(["file_name", "line_no"]).any()
    assert os.path.isdir(scratch)


def test_scoring_stream_resumes_and_matches_batch(spark, landing):
    from halfstar.plans.ingest import score_rating_batch
    src, dst = landing
    shutil.copy(f"{src}/ratings.parquet", f"{dst}/ratings.parquet")
    land(src, dst, "rating_lines", 2, 0)
    jobs.stream_score_ratings(spark, dst).count()
    land(src, dst, "rating_lines", 2, 1)
    got = jobs.stream_score_ratings(spark, dst).toPandas()
    want = score_rating_batch(spark, src).toPandas()
    assert compare(got, want[got.columns], ["file_name", "line_no"], 1e-9) == []
    assert not got.duplicated(["file_name", "line_no"]).any()


def test_dedupe_quarantine_once_per_event(spark, landing):
    from halfstar.operators.cleaning import quarantined_ratings
    src, dst = landing
    land(src, dst, "ratings", 2, 0)
    jobs.stream_dedupe_ratings(spark, dst).count()
    land(src, dst, "ratings", 2, 1)
    jobs.stream_dedupe_ratings(spark, dst).count()
    sink = spark.read.parquet(jobs._folder(spark, "stream_dedupe_ratings", dst) + "/sink")
    got = sink.where("outcome = 'quarantined'").select(
        "rating_id", "user_id", "item_id", "rating", "rated_at", "reason").toPandas()
    want = quarantined_ratings(tables.ratings(spark, src)).toPandas()
    assert compare(got, want[got.columns], ["rating_id"]) == []
    assert got.rating_id.is_unique
