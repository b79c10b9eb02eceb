"""Parsing of raw rating lines, per-file faults and the history upsert."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from halfstar.plans.ingest import merge_history
from halfstar.sources import rating_lines as rl

# Made-up lines for the test, many deliberately malformed.
CASES = [
    ("1::2::4::1700000000", None, 4.0),
    ("1::2::4.0::1700000000\r", None, 4.0),
    (" 1 :: 2 ::3.5:: 1700000000", None, 3.5),
    ("1::2::0.5::0", None, 0.5),
    ("", "empty_line", None),
    ("\r", "empty_line", None),
    ("userId::movieId::rating::timestamp", "bad_user_id", None),
    ("u1::2::3::1700000000", "bad_user_id", None),
    ("99999999999999999999::2::3::1700000000", "bad_user_id", None),
    ("1::x::3::1700000000", "bad_item_id", None),
    ("1::2::4,0::1700000000", "bad_rating", None),
    ("1::2::NA::1700000000", "bad_rating", None),
    ("1::2::::1700000000", "bad_rating", None),
    ("1::2::6::1700000000", "rating_off_scale", None),
    ("1::2::0::1700000000", "rating_off_scale", None),
    ("1::2::-1::1700000000", "rating_off_scale", None),
    ("1::2::3.25::1700000000", "rating_off_scale", None),
    ("1::2::4::1700000000000", "bad_timestamp", None),
    ("1::2::4::", "bad_timestamp", None),
    ("1::2::4", "field_count", None),
    ("1::2::4::1700000000::web", "field_count", None),
    ("1\t2\t4\t1700000000", "field_count", None),
    ("1::2::4::1700000000\r\r", "bad_timestamp", None),
]


def test_line_rules(spark):
    df = spark.createDataFrame([("f", i, line) for i, (line, _, _) in enumerate(CASES)],
                               "file_name string, line_no long, line string")
    got = {r.line_no: r for r in rl.parse_lines(df, "file_name", "line_no").collect()}
    for i, (line, reason, rating) in enumerate(CASES):
        assert got[i].reason == reason, line
        if reason is None:
            assert got[i].rating == rating and got[i].user_id == 1 and got[i].item_id == 2
    assert got[0].rated_at == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_quarantine_and_parsed_partition_all_lines(spark):
    df = spark.createDataFrame([("f", i, line) for i, (line, _, _) in enumerate(CASES)],
                               "file_name string, line_no long, line string")
    parsed = rl.parse_lines(df, "file_name", "line_no")
    good = rl.parsed_rows(parsed, "file_name", "line_no").count()
    bad = rl.quarantined_rows(parsed, "file_name", "line_no").count()
    assert good + bad == len(CASES) and good == 4, good


def test_rating_line_faults_finds_exact_copies(spark, scratch):
    from halfstar.plans.ingest import rating_line_faults
    rows = []
    for f, lines in {"a.dat": ["1::2::3::4", "", "x"], "a-resent.dat": ["1::2::3::4", "", "x"],
                     "a-resent2.dat": ["1::2::3::4", "", "x"],
                     "b.dat": ["1::2::3::4", "", "y"], "c.dat": ["", "1::2::3::4", "x"]}.items():
        rows += [(f, i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string") \
        .write.parquet(scratch + "/rating_lines.parquet")
    got = {r.file_name: r for r in rating_line_faults(spark, scratch).collect()}
    # '-' sorts before '.', so a-resent.dat is the smallest of the three equal files
    assert got["a.dat"].copy_of == "a-resent.dat" and got["a-resent2.dat"].copy_of == "a-resent.dat"
    assert got["a-resent.dat"].copy_of == "a-resent2.dat"
    assert got["b.dat"].copy_of is None and got["c.dat"].copy_of is None
    assert (got["a.dat"].n_lines, got["a.dat"].n_parsed, got["a.dat"].n_blank) == (3, 1, 1)


def test_upsert_batch_wins_and_rerun_changes_nothing(spark):
    t = dt.datetime(2020, 1, 1)
    history = spark.createDataFrame([(1, 10, t, 7, 3.0), (1, 10, t, 9, 3.5), (2, 10, t, 8, 4.0)],
                                    "user_id long, item_id long, rated_at timestamp, rating_id long, rating double")
    batch = spark.createDataFrame([("f", 1, 1, 10, t, 5.0), ("f", 2, 1, 10, t, 1.0), ("g", 1, 3, 10, t, 2.0)],
                                  "file_name string, line_no long, user_id long, item_id long, "
                                  "rated_at timestamp, rating double")
    merged = merge_history(history, batch)
    got = {r.user_id: (r.rating, r.rating_id, r.from_batch) for r in merged.collect()}
    assert got[1] == (1.0, 9, True) and got[2] == (4.0, 8, False) and got[3] == (2.0, None, True)
    again = merge_history(merged.select("user_id", "item_id", "rated_at", "rating_id", "rating"), batch)
    cols = ["user_id", "item_id", "rated_at", "rating", "rating_id", "from_batch"]
    assert sorted(again.select(cols).collect()) == sorted(merged.select(cols).collect())
