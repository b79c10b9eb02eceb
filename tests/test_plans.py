"""Physical plans: pruning reaches the scan, Python stays out of the model, and
no window runs over all fact rows."""

import pytest

from conftest import data_dir
from halfstar.plans import model_jobs, profiling
from halfstar.plans.data import RatingData


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data(spark):
    return RatingData(spark, data_dir("sf0.001"))


def test_dev_reads_prune_the_val_partition(data):
    text = plan(data.dev().select("user_id", "rating"))
    assert "PartitionFilters: [isnotnull(split" in text and "(split" in text
    assert "ReadSchema: struct<user_id:bigint,rating:double>" in text


def test_model_scoring_runs_no_python(spark, data):
    for df in (model_jobs.predictions(spark, data.base_dir), model_jobs.evaluate_stages(spark, data.base_dir),
               model_jobs.sweep_user_genre(spark, data.base_dir)):
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_profiles_and_latest_ratings_use_no_window(spark, data):
    for df in (profiling.current_ratings(spark, data.base_dir), profiling.user_activity(spark, data.base_dir),
               profiling.column_profile(spark, data.base_dir)):
        assert "Window" not in plan(df)


def test_filters_reach_the_ratings_scan(spark, data):
    from halfstar.operators.cleaning import usable_ratings
    text = plan(usable_ratings(data.ratings()))
    assert "PushedFilters: [In(rating" in text or "PushedFilters: [IsNotNull(rating)" in text


def test_only_repeated_ratings_are_shuffled_whole(spark):
    from halfstar.operators.cleaning import usable_ratings
    rows = [(1, 7, 4.0), (2, 7, 3.0), (2, 7, 3.0), (None, 8, 1.0), (None, 8, 1.0), (3, 9, None)]
    found = usable_ratings(spark.createDataFrame(rows, "rating_id long, user_id long, rating double"))
    assert sorted(found.collect(), key=str) == sorted([(1, 7, 4.0), (2, 7, 3.0), (None, 8, 1.0)], key=str)
    assert "Union" in plan(found) and "BroadcastHashJoin" in plan(found)


def test_work_tables_are_compressed_densely(spark):
    from halfstar.session import stored
    assert all(f.endswith(".zstd.parquet") for f in stored(spark.range(3), "numbers").inputFiles())


def test_the_model_stream_reads_only_what_it_sums(spark, data):
    from halfstar.streaming.jobs import _usable_events
    assert _usable_events(spark, data.base_dir, "user_id", "item_id", "rating").columns == ["rating_id", "user_id", "item_id", "rating"]
