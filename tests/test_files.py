"""Raw .dat readers and the saved-split round trip, on files written here."""

import datetime as dt

import pytest

from halfstar.sources.dat_files import read_movies_dat, read_ratings_dat
from halfstar.sources.split_files import SPLIT_FILE_SCHEMA, load_splits, save_splits


def test_ratings_dat(spark, scratch):
    # made-up lines for the test, two of them deliberately bad
    with open(f"{scratch}/ratings.dat", "wb") as fh:
        fh.write(b"1::10::4.5::1700000000\r\n2::11::5::1700000001\nbad line\n3::12::10::1\n")
    parsed, quarantined = read_ratings_dat(spark, f"{scratch}/ratings.dat")
    rows = sorted((r.user_id, r.item_id, r.rating) for r in parsed.collect())
    assert rows == [(1, 10, 4.5), (2, 11, 5.0)]
    assert sorted(r.reason for r in quarantined.collect()) == ["field_count", "rating_off_scale"]


def test_movies_dat(spark, scratch):
    with open(f"{scratch}/movies.dat", "w", encoding="utf-8") as fh:
        fh.write('1::"Quoted" Thing, The (1999)::A\n2::a::b::c\n3::a\nx::a::A\n')
    rows = {r.title: r for r in read_movies_dat(spark, f"{scratch}/movies.dat").collect()}
    assert rows['"Quoted" Thing, The (1999)'].item_id == 1 and rows['"Quoted" Thing, The (1999)'].genres == "A"
    got = {(r.item_id, r.genres) for r in read_movies_dat(spark, f"{scratch}/movies.dat").collect()
           if r.title == "a"}
    assert got == {(2, "b::c"), (3, ""), (None, "A")}


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_saved_splits_round_trip(spark, scratch, fmt):
    t = dt.datetime(2020, 5, 17, 3, 4, 5)
    rows = [(1, 7, 10, 4.5, t, 'He said "hi", then: left (1999)', "Comedy|Drama", "dev"),
            (2, 7, 11, 0.5, t, None, None, "val"),
            (3, 8, 12, 3.0, t, "", "NA", "dev"),
            (4, 8, 13, 5.0, t, " trailing blank ", "a::b", "val"),
            (5, 9, 14, 2.0, t, "Kana カナ, 한글 (2010)", "", "dev")]
    df = spark.createDataFrame(rows, SPLIT_FILE_SCHEMA)
    save_splits(df, scratch + "/saved", fmt)
    back = sorted(load_splits(spark, scratch + "/saved", fmt).collect())
    assert back == sorted(df.collect())


def test_resume_reads_saved_files_without_redrawing(spark):
    from conftest import data_dir
    from halfstar.plans.files import resume_from_saved_splits
    first = resume_from_saved_splits(spark, data_dir("sf0.001"))
    second = resume_from_saved_splits(spark, data_dir("sf0.001"))
    assert sorted(first.inputFiles()) == sorted(second.inputFiles())
    assert first.count() == second.count() > 0
