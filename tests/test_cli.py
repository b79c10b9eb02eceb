"""The command line lists every job and runs one."""

from conftest import data_dir
from halfstar import cli


def test_every_job_is_listed():
    names = set(cli.jobs())
    for expected in ("build_holdout_splits", "evaluate_stages", "ingest_rating_archives",
                     "stream_model_refresh", "approx_top_items", "resume_from_saved_splits"):
        assert expected in names
    assert len(names) >= 71


def test_run_writes_the_result(spark, scratch):
    out = scratch + "/dist"
    assert cli.main(["run", "rating_distribution", data_dir("sf0.001"), "--write", out]) == 0
    assert spark.read.parquet(out).count() == 10
