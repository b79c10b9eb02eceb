"""Jobs whose result SQL cannot state, checked by brute force and by laws."""

import datetime as dt
import io
import zipfile

import numpy as np
import pytest

from conftest import data_dir
from halfstar.plans import approx, archives, model_jobs
from halfstar.plans.data import RatingData

HALF_STARS = {k / 2 for k in range(1, 11)}


def parse_rating_line(line: str):
    """Plain-Python statement of the rating-line rules, for comparison."""
    text = line[:-1] if line.endswith("\r") else line
    f = [p.strip(" ") for p in text.split("::")]
    if len(f) != 4:
        return None
    try:
        uid, iid = int(f[0]), int(f[1])
        val = float(f[2]) if f[2].replace(".", "", 1).isdigit() else None
    except ValueError:
        return None
    if val is None or val not in HALF_STARS or not (f[3].isdigit() and len(f[3]) <= 10):
        return None
    if not (-2**63 <= uid < 2**63 and -2**63 <= iid < 2**63):
        return None
    return uid, iid, val, int(f[3])


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_ingest_rating_archives_matches_plain_parse(spark, scratch):
    # made-up drops for the test, one of them cut short
    ratings_a = "1::10::4::1700000000\r\n2::11::4,5::1700000000\n \t\n3::12::3.5::1700000000::x\n4::13::5::17\n\n"
    ratings_b = "5::10::0.5::1600000000\nuser::film::r::t\n6::14::2.0::1600000001\n"
    rows = [("a.zip", dt.datetime(2024, 1, 1), make_zip({"d/ratings.dat": ratings_a, "d/movies.dat": "10::T (1999)::A\n"})),
            ("b.zip", dt.datetime(2024, 2, 1), make_zip({"e/ratings.dat": ratings_b})),
            ("c.zip", dt.datetime(2024, 3, 1), make_zip({"f/ratings.dat": ratings_b})[:40])]
    spark.createDataFrame(rows, "archive_name string, received_at timestamp, content binary") \
        .write.parquet(scratch + "/rating_archives.parquet")
    got = {(r.archive_name, r.line_no): (r.user_id, r.item_id, r.rating, int(r.rated_at.replace(
        tzinfo=dt.timezone.utc).timestamp())) for r in archives.ingest_rating_archives(spark, scratch).collect()}
    want = {}
    for name, text in (("a.zip", ratings_a), ("b.zip", ratings_b)):
        pieces = text.split("\n")
        if pieces[-1] == "":
            pieces.pop()
        for i, line in enumerate(pieces, start=1):
            parsed = parse_rating_line(line)
            if parsed:
                want[(name, i)] = parsed
    assert got == want
    quarantine = archives.archive_quarantine_rows(spark, scratch).collect()
    assert any(r.archive_name == "c.zip" and r.line_no is None for r in quarantine)


def test_approx_item_quartiles_rank_error(spark):
    d = data_dir("sf0.01")
    dev = np.array([r.item_id for r in RatingData(spark, d).dev().select("item_id").collect()])
    n = len(dev)
    for r in approx.approx_item_quartiles(spark, d).collect():
        rank = int((dev <= r.value).sum())
        assert r.value in set(dev.tolist())
        assert abs(rank - r.q * n / 100) <= 0.01 * n


def test_taste_clusters_cover_every_dev_user(spark):
    d = data_dir("sf0.001")
    got = model_jobs.user_taste_clusters(spark, d)
    rows = got.collect()
    users = {r.user_id for r in RatingData(spark, d).dev().select("user_id").distinct().collect()}
    assert {r.user_id for r in rows} == users
    assert all(0 <= r.cluster < 8 for r in rows)
    again = {r.user_id: r.cluster for r in model_jobs.user_taste_clusters(spark, d).collect()}
    assert again == {r.user_id: r.cluster for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_member_lines_are_every_line(spark, folder):
    import pyarrow.parquet as pq
    d = data_dir(folder)
    table = pq.read_table(f"{d}/rating_archives.parquet").to_pylist()
    want = set()
    for row in table:
        try:
            with zipfile.ZipFile(io.BytesIO(row["content"])) as zf:
                members = [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
        except Exception:
            continue
        for name, data in members:
            pieces = data.decode("utf-8", errors="replace").split("\n")
            if pieces and pieces[-1] == "":
                pieces.pop()
            want.update((row["archive_name"], name, i, p) for i, p in enumerate(pieces, start=1))
    got = {tuple(r) for r in archives.archive_member_lines(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_approx_dataset_counts_within_two_percent(spark, folder):
    from oracle import duck
    d = data_dir(folder)
    exact = duck(d).sql(approx.EXACT_DATASET_COUNTS_SQL).df().iloc[0]
    got = approx.approx_dataset_counts(spark, d).first()
    for name in ("users_est", "items_est", "genres_est", "cells_est"):
        want = float(exact[name])
        if want < 1000:
            assert got[name] == want
        else:
            assert abs(got[name] - want) <= 0.02 * want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_approx_top_items_bounds(spark, folder):
    from oracle import duck
    d = data_dir(folder)
    exact = duck(d).sql(approx.EXACT_ITEM_COUNTS_SQL).df()
    total = int(exact.total.iloc[0])
    got = {r.item_id: r.n_est for r in approx.approx_top_items(spark, d).collect()}
    heavy = set(exact.loc[exact.share >= 0.01, "item_id"])
    light = set(exact.loc[exact.share < 0.005, "item_id"])
    assert heavy <= set(got) and not (light & set(got))
    counts = dict(zip(exact.item_id, exact.n))
    assert all(abs(n - counts[i]) <= 0.001 * total for i, n in got.items())


def test_archived_titles_are_parsed_and_merged_into_the_catalogue(spark, scratch):
    # made-up drops for the test: film 10 is renamed twice, film 12 is new
    drops = [("a.zip", dt.datetime(2024, 1, 1), make_zip({"d/movies.dat": "10::First (1999)::A\n11::No genres\n"})),
             ("b.zip", dt.datetime(2024, 2, 1), make_zip({"movies.dat": "10::Second (1999)::A|B::C\r\n12::New (2024)::C\n"})),
             ("c.zip", dt.datetime(2024, 3, 1), b"no archive")]
    spark.createDataFrame(drops, "archive_name string, received_at timestamp, content binary") \
        .write.parquet(scratch + "/rating_archives.parquet")
    spark.createDataFrame([(10, "Old (1999)", "A"), (13, "Kept (1990)", None)], "item_id long, title string, genres string") \
        .write.parquet(scratch + "/titles.parquet")
    parsed = {(r.archive_name, r.line_no): (r.item_id, r.title) for r in archives.parse_archive_titles(spark, scratch).collect()}
    assert parsed == {("a.zip", 1): (10, "First (1999)"), ("a.zip", 2): (11, "No genres"),
                      ("b.zip", 1): (10, "Second (1999)"), ("b.zip", 2): (12, "New (2024)")}
    merged = {r.item_id: (r.title, r.source, r.updated_from) for r in archives.merge_catalogue_updates(spark, scratch).collect()}
    assert merged == {10: ("Second (1999)", "update", "b.zip"), 11: ("No genres", "update", "a.zip"),
                      12: ("New (2024)", "update", "b.zip"), 13: ("Kept (1990)", "catalogue", None)}
