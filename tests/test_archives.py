"""The zip archive scan and the parsing of catalogue lines, on archives built here."""

import datetime as dt
import io
import zipfile

import pytest

from halfstar.plans.archives import merge_catalogue
from halfstar.sources import archives as arc


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


@pytest.fixture(scope="module")
def scan(spark):
    # Made-up archives for the test: an invalid UTF-8 byte, a Windows-1252 title,
    # a missing member and a deliberately truncated copy.
    good = make_zip({
        "drop/ratings.dat": b"1::10::4::1700000000\r\n2::11::bad::1\n\xff3::12::5::1700000000\n\n",
        # the title bytes are Windows-1252, not UTF-8
        "drop/movies.dat": b"10::Caf\xe9 (1999)::Drama\n11::a::b::c\n12::a\nx::a::A\n\n",
    })
    no_movies = make_zip({"d2/ratings.dat": b"5::10::3::1700000000\n"})
    no_ratings = make_zip({"d3/movies.dat": b"13::New (2020)::Comedy\n"})
    truncated = good[: len(good) // 2]
    rows = [("good.zip", dt.datetime(2024, 1, 2), good), ("no_movies.zip", dt.datetime(2024, 1, 1), no_movies),
            ("no_ratings.zip", dt.datetime(2024, 1, 3), no_ratings),
            ("cut.zip", dt.datetime(2024, 1, 4), truncated)]
    df = spark.createDataFrame(rows, "archive_name string, received_at timestamp, content binary")
    return arc.scan_archives(df.repartition(3)).cache()


def test_member_lines_split_at_line_feeds(scan):
    lines = {(r.member, r.line_no): r.line for r in arc.member_lines(scan)
             .where("archive_name = 'good.zip'").collect()}
    assert lines[("drop/ratings.dat", 1)] == "1::10::4::1700000000\r"
    assert lines[("drop/ratings.dat", 3)] == "�3::12::5::1700000000"
    assert lines[("drop/ratings.dat", 4)] == ""
    assert ("drop/ratings.dat", 5) not in lines
    assert lines[("drop/movies.dat", 1)] == "Caf� (1999)::Drama".join(["10::", ""])


def test_unreadable_archive_gives_no_lines(scan):
    assert scan.where("archive_name = 'cut.zip' AND kind = 'line'").count() == 0
    assert scan.where("archive_name = 'cut.zip' AND kind = 'error'").count() == 1


def test_archives_without_ratings_member(scan):
    assert [r.archive_name for r in arc.archives_without(scan, "ratings.dat").collect()] == ["no_ratings.zip"]


def test_title_lines_split_into_three_fields(scan):
    rows = {r.line_no: r for r in arc.parse_title_lines(arc.chosen_member_lines(scan, "movies.dat"))
            .where("archive_name = 'good.zip'").collect()}
    assert rows[1].item_id == 10 and rows[1].title == "Caf� (1999)" and rows[1].genres == "Drama"
    assert rows[2].genres == "b::c"
    assert rows[3].title == "a" and rows[3].genres == ""
    assert rows[4].item_id is None and rows[4].title == "a"
    assert 5 not in rows


def test_catalogue_merge_latest_archive_wins_and_is_idempotent(spark):
    cat = spark.createDataFrame([(1, "Old (1990)", "Drama"), (2, "Keep (1991)", "Comedy")],
                                "item_id long, title string, genres string")
    upd = spark.createDataFrame(
        [("a.zip", dt.datetime(2024, 1, 1), 1, 1, "First (1990)", "Drama|War"),
         ("b.zip", dt.datetime(2024, 2, 1), 3, 1, "Second (1990)", "War"),
         ("b.zip", dt.datetime(2024, 2, 1), 4, 5, "New (2024)", "Comedy")],
        "archive_name string, received_at timestamp, line_no long, item_id long, title string, genres string")
    merged = merge_catalogue(cat, upd)
    got = {r.item_id: r for r in merged.collect()}
    assert got[1].title == "Second (1990)" and got[1].updated_from == "b.zip" and got[1].source == "update"
    assert got[2].source == "catalogue" and got[2].updated_from is None
    assert got[5].title == "New (2024)"
    again = merge_catalogue(merged.select("item_id", "title", "genres"), upd)
    assert sorted(again.collect()) == sorted(merged.collect())
