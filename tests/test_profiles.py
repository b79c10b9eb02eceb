"""Column expressions, cleaning and profiles on rows built here, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from halfstar.functions.columns import cell_key, release_year, utc_day
from halfstar.operators.cleaning import duplicate_deliveries, quarantined_ratings, usable_ratings
from halfstar.operators.profile import genres_state, numeric_profile, text_profile

RATINGS = "rating_id long, user_id long, item_id long, rating double, rated_at timestamp, received_at timestamp"
T = dt.datetime(2020, 1, 1)


@pytest.mark.parametrize("title,year", [
    ("A (B) (1995)", 1995), ("Name, The (1999) ", 1999), ("none", None), ("Show (2001-2004)", None),
    ("Film (1999) extra", None), ('"Quoted" Thing, The (1999)', 1999), ("Kana カナ (2010)", 2010),
    ("(1999)(2000)", 2000), ("Film (１９９９)", None)])
def test_release_year(spark, title, year):
    assert spark.createDataFrame([(title,)], "t string").select(release_year("t")).first()[0] == year


@pytest.mark.parametrize("genres,state", [
    (None, "null"), ("", "empty"), ("(none)", "placeholder"), ("Comedy|Drama", "ok"), ("Drama", "ok"),
    ("Drama|Comedy", "irregular"), ("comedy", "irregular"), ("Drama ", "irregular"), ("Comedy||Drama", "irregular"),
    ("Comedy|Comedy", "irregular"), (" Comedy", "irregular"), ("Zoo|Émigré", "ok"), ("Émigré|Zoo", "irregular")])
def test_genres_state(spark, genres, state):
    assert spark.createDataFrame([(genres,)], "g string").select(genres_state("g")).first()[0] == state


def test_cell_key_text(spark):
    df = spark.createDataFrame([(7, None), (7, "NA"), (0, "A|B")], "u long, g string")
    assert [r[0] for r in df.select(cell_key("u", "g")).collect()] == ["7 NA", "7 NA", "0 A|B"]


def test_utc_day_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1_600_000_000,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        assert df.select(utc_day("t")).first()[0] == dt.date(2020, 9, 13)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_usable_quarantine_and_duplicates(spark):
    rows = [(1, 5, 10, 4.0, T, T), (1, 5, 10, 4.0, T, T), (2, 5, 11, None, T, T), (3, 5, 12, 3.25, T, T),
            (4, 5, 13, float("nan"), T, T), (5, 6, 10, 0.5, T, T), (5, 6, 10, 0.5, T, None)]
    df = spark.createDataFrame(rows, RATINGS)
    assert sorted(r.rating_id for r in usable_ratings(df).collect()) == [1, 5]
    reasons = {r.rating_id: r.reason for r in quarantined_ratings(df).collect()}
    assert reasons == {2: "null_rating", 3: "off_scale", 4: "off_scale"}
    dups = {r.rating_id: (r.copies, r.identical) for r in duplicate_deliveries(df).collect()}
    assert dups == {1: (2, True), 5: (2, False)}


def test_profiles_count_nulls_and_distincts(spark):
    df = spark.createDataFrame([(1, "a", T), (1, None, T), (2, "A", None), (3, "a ", T)],
                               "x long, s string, t timestamp")
    num = {r.column: r for r in numeric_profile(df.select("x", "t")).collect()}
    assert (num["x"].n_rows, num["x"].n_null, num["x"].n_distinct) == (4, 0, 3)
    assert num["t"].n_null == 1 and num["t"].min_value == pytest.approx(T.replace(tzinfo=dt.timezone.utc).timestamp())
    txt = {r.column: r for r in text_profile(df).collect()}
    assert (txt["s"].n_null, txt["s"].n_distinct) == (1, 4)
    assert txt["x"].type == "bigint" and txt["t"].type == "timestamp"


@pytest.mark.parametrize("profile,n_distinct", [(numeric_profile, 2), (text_profile, 3)])
def test_profiles_take_one_column_at_a_time(spark, profile, n_distinct):
    found = profile(spark.createDataFrame([(1, 1.0), (2, 2.0), (None, 2.0)], "x long, y double"))
    assert [(r.column, r.n_rows, r.n_null, r.n_distinct) for r in found.collect()] == [("x", 3, 1, n_distinct), ("y", 3, 0, 2)]
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
