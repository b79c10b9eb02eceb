"""Joins with the catalogue and with effects leave the ratings where they are."""

import datetime as dt

import pytest

from halfstar.operators import split
from halfstar.operators.cleaning import enrich
from halfstar.operators.model import fit_statistics
from halfstar.plans.profiling import orphan_ratings
from halfstar.sources import tables

T = dt.datetime(2020, 1, 1)


@pytest.fixture()
def measured_joins(spark):
    """A session that broadcasts only what it is told to."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture()
def given(measured_joins):
    ratings = measured_joins.createDataFrame([(i, i % 3, i % 4, 3.0 + i % 2, T, T) for i in range(12)], tables.RATINGS_SCHEMA)
    return ratings, measured_joins.createDataFrame([(i, f"Film {i} (1999)", "Drama") for i in range(3)], tables.TITLES_SCHEMA)


def sorted_joins(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin")


def test_titles_are_looked_up(given):
    found = enrich(*given)
    assert sorted_joins(found) == 0
    assert {(r.item_id, r.release_year) for r in found.collect()} == {(0, 1999), (1, 1999), (2, 1999), (3, None)}


def test_missing_films_are_looked_up(given, spark, scratch):
    for name, table in zip(("ratings", "titles"), given):
        table.write.parquet(f"{scratch}/{name}.parquet")
    found = orphan_ratings(spark, scratch)
    assert sorted_joins(found) == 0
    assert [(r.item_id, r.n, r.n_users) for r in found.collect()] == [(3, 3, 3)]


def test_only_cell_effects_are_joined_by_shuffling(given):
    rows = enrich(*given).select("user_id", "item_id", "genres", "rating")
    stats = fit_statistics(rows)
    assert sorted_joins(stats.attach(rows)) == 1
    assert sorted_joins(stats.score(rows, 5, 5)) == 1
    for scored in (stats.attach(rows), stats.model(5, 5).transform(rows)):  # cells first: the shuffled rows are still narrow
        text = scored._jdf.queryExecution().executedPlan().toString()
        assert text.index("BroadcastHashJoin") < text.index("SortMergeJoin")


def test_coverage_repair_saves_keys_alone(given):
    saved = []

    def save(df, name):
        saved.append(df.columns)
        return df

    drawn = given[0].selectExpr("*", "rating_id < 2 AS candidate")
    assert split.repair_coverage(drawn, save=save).where("split = 'val'").count() == 2
    assert saved == [["user_id"], ["item_id"]]
