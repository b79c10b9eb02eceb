"""From zip files in a folder to tables and a fitted model; training on the past only."""

import datetime as dt
import os
import zipfile

import pytest

from conftest import data_dir
from halfstar.plans.archive_folder import load_archive_folder, read_archive_folder, train_from_archives
from halfstar.sources import tables


@pytest.fixture()
def drops(spark, scratch):
    """Made-up archives; the later one repeats an event with another rating."""
    def put(name, ratings, day):
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with zipfile.ZipFile(f"{scratch}/{name}", "w") as archive:
            archive.writestr("d/ratings.dat", "\n".join(ratings))
            archive.writestr("d/movies.dat", "900::New (2020)::Drama\n")
        return name, dt.datetime(2024, 1, day)

    lines = [f"{u}::{i}::{(u * i) % 5 + 1}::{1_600_000_000 + u}" for u in range(1, 30) for i in (1, 2, 900)]
    times = [put("b/first.zip", lines, 1), put("a.zip", ["1::1::5::1600000001", "77::1::3::1600000000", "bad"], 2)]
    received = spark.createDataFrame(times, "archive_name string, received_at timestamp")
    return scratch, received, spark.createDataFrame([(1, "One (1999)", "Comedy")], tables.TITLES_SCHEMA)


def test_events_are_numbered_by_first_line_and_keep_the_last_rating(spark, drops):
    folder, received, catalogue = drops
    rows = {r.rating_id: r for r in load_archive_folder(spark, folder, catalogue, received).collect()}
    assert sorted(rows) == list(range(1, 89))
    assert (rows[1].user_id, rows[1].item_id, rows[1].rating, rows[1].received_at) == (1, 1, 5.0, dt.datetime(2024, 1, 2))
    assert rows[88].user_id == 77


def test_an_unreadable_archive_changes_no_stage(spark, drops):
    folder, received, catalogue = drops
    before = sorted(map(tuple, train_from_archives(spark, folder, catalogue, received).collect()))
    with open(f"{folder}/cut.zip", "wb") as damaged:
        damaged.write(b"PK\x03\x04 cut short")
    assert len(before) == 12
    after = sorted(map(tuple, train_from_archives(spark, folder, catalogue, received).collect()))
    assert [r[:3] for r in after] == [r[:3] for r in before]
    assert [r[3] for r in after] == pytest.approx([r[3] for r in before])


def test_archives_of_nested_folders_keep_their_own_names(spark, scratch):
    names = ["x.zip", "drops/x.zip", "drops/drops/x.zip", "drops/y.archive"]
    for name in names:
        os.makedirs(os.path.dirname(f"{scratch}/drops/{name}"), exist_ok=True)
        with zipfile.ZipFile(f"{scratch}/drops/{name}", "w") as archive:
            archive.writestr("d/ratings.dat", name)
    for folder in (f"{scratch}/drops", f"file://{scratch}/drops/"):
        assert sorted(r.archive_name for r in read_archive_folder(spark, folder).collect()) == sorted(names)
