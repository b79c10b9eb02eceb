"""Tables that are replaced, delivered as folders or dropped later, and streams
that go on after a code change."""

import datetime as dt
import io
import zipfile

import pytest

from halfstar import session
from halfstar.operators.profile import numeric_profile
from halfstar.operators.sketches import heavy_hitters
from halfstar.plans.profiling import rating_distribution
from halfstar.sources import archives, tables
from halfstar.streaming import jobs

DAY = dt.datetime(2024, 1, 1)


def write_ratings(spark, path, ids, rated=DAY, received=DAY):
    rows = [(i, i % 7 + 1, i % 3 + 1, 4.0, rated, received) for i in ids]
    spark.createDataFrame(rows, tables.RATINGS_SCHEMA).repartition(3).write.parquet(path)


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(1, "A (1999)", "Drama"), (2, "B (2000)", "Comedy")], tables.TITLES_SCHEMA) \
        .write.parquet(f"{scratch}/titles.parquet")
    write_ratings(spark, f"{scratch}/ratings.parquet", range(50))
    return scratch


def test_added_and_replaced_files_change_the_result(spark, folder):
    def count():
        return sum(r.n for r in rating_distribution(spark, folder).collect())

    assert count() == 50
    write_ratings(spark, f"{folder}/ratings-2.parquet", range(50, 80))
    assert count() == 80
    before = tables.fingerprint(spark, folder, "titles")
    spark.createDataFrame([(3, "C", None)], tables.TITLES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/titles.parquet")
    assert tables.fingerprint(spark, folder, "titles") != before


def test_streams_read_folders_and_go_on_after_a_code_change(spark, folder, monkeypatch):
    assert sum(r.n for r in jobs.stream_item_rating_stats(spark, folder).collect()) == 50
    monkeypatch.setattr(session, "PACKAGE_DIGEST", "changed")
    write_ratings(spark, f"{folder}/ratings-2.parquet", range(40, 80))
    assert sum(r.n for r in jobs.stream_item_rating_stats(spark, folder).collect()) == 80


def test_a_catalogue_change_reaches_the_refreshed_model(spark, folder):
    def genres():
        return {r.genres for r in jobs.stream_model_refresh(spark, folder).where("effect = 'user_genre'").collect()}

    assert genres() == {"Drama", "Comedy", None}
    spark.createDataFrame([(3, "C", "Horror")], tables.TITLES_SCHEMA).write.parquet(f"{folder}/titles-2.parquet")
    assert genres() == {"Drama", "Comedy", "Horror"}


def test_thirty_days_are_elapsed_time(spark, scratch):
    # Made-up events around the New York clock change of 10 March 2024.
    rated = dt.datetime(2024, 2, 20, 12, tzinfo=dt.timezone.utc)
    on_time, late = rated + dt.timedelta(days=29, hours=23.5), rated + dt.timedelta(days=30, seconds=1)
    write_ratings(spark, f"{scratch}/ratings.parquet", [1], rated, on_time)
    write_ratings(spark, f"{scratch}/ratings-2.parquet", [2], rated, late)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r.rating_id for r in jobs.stream_too_late_ratings(spark, scratch).collect()] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def make_zip(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return out.getvalue()


def test_a_damaged_member_spoils_no_other(spark):
    # Deliberately corrupted: one byte of the side file's stored text is changed.
    damaged = make_zip({"d/ratings.dat": b"1::1::4::1\n2::2::5::2\n", "d/notes.txt": b"side file"}).replace(b"side file", b"sidE file")
    rows = [("damaged.zip", damaged), ("empty.zip", make_zip({})), ("long.zip", make_zip({"ratings.dat": b"1::1::4::1\n" * 60_000}))]
    scan = archives.scan_archives(spark.createDataFrame(rows, "archive_name string, content binary")).cache()
    lines = {r.archive_name: r["count"] for r in archives.member_lines(scan).groupBy("archive_name").count().collect()}
    assert lines == {"damaged.zip": 2, "long.zip": 60_000}
    assert [r.member for r in scan.where("kind = 'error'").collect()] == ["d/notes.txt"]
    assert [r.archive_name for r in archives.archives_without(scan, "ratings.dat").collect()] == ["empty.zip"]


def test_neighbouring_large_ids_are_distinct(spark):
    ids = spark.createDataFrame([(2 ** 53,), (2 ** 53 + 1,), (None,)], "id long")
    assert [(r.n_distinct, r.n_null) for r in numeric_profile(ids).collect()] == [(2, 1)]


def test_heavy_values_do_not_depend_on_row_order(spark):
    rows = spark.range(20_000).selectExpr("CASE WHEN id % 10 = 0 THEN 7 ELSE id END AS item_id")
    for order in ("item_id", "-item_id"):
        found = heavy_hitters(rows.selectExpr("*").orderBy(order.strip("-"), ascending=order[0] != "-"), "item_id", 0.05, tracked=1000)
        assert [tuple(r) for r in found.collect()] == [(7, 2001.0)]
