"""Laws of the stratified draw and the coverage repair, against brute force."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators import split


def brute_force(rows, percent, seed):
    """Sort each stratum by md5('<seed>:<id>') then id; take ceil(n * p / 100)."""
    out = set()
    strata = {}
    for rid, s in rows:
        strata.setdefault(s, []).append(rid)
    for s, ids in strata.items():
        ids.sort(key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))
        k = (len(ids) * percent + 99) // 100
        out.update(ids[:k])
    return out


@pytest.mark.parametrize("percent,seed", [(10, 1), (30, 42), (7, 3)])
def test_draw_matches_brute_force(spark, percent, seed):
    rng = np.random.default_rng(seed)
    rows = [(int(i), int(s)) for i, s in zip(rng.choice(10**12, 3000, replace=False), rng.integers(0, 4, 3000))]
    df = spark.createDataFrame(rows, "rating_id long, stratum int")
    drawn, cutoffs = split.draw_stratified(df, stratum="stratum", key="rating_id", percent=percent,
                                           seed=seed)
    got = {r.rating_id for r in drawn.where("candidate").collect()}
    assert got == brute_force(rows, percent, seed)
    assert all(c.k == (c.n * percent + 99) // 100 for c in cutoffs)


def test_exact_count_per_stratum(spark):
    df = spark.range(100).select(F.col("id").alias("rating_id"), F.lit(0).alias("stratum"))
    drawn, _ = split.draw_stratified(df, stratum="stratum", key="rating_id", percent=7, seed=1)
    assert drawn.where("candidate").count() == 7


def test_draw_ignores_partitioning_and_order(spark):
    df = spark.range(5000).select(F.col("id").alias("rating_id"), (F.col("id") % 3).cast("int").alias("stratum"))
    a, _ = split.draw_stratified(df, stratum="stratum", key="rating_id", percent=10, seed=1)
    b, _ = split.draw_stratified(df.repartition(13).orderBy(F.rand(5)), stratum="stratum",
                                 key="rating_id", percent=10, seed=1)
    def ids(d):
        return {r.rating_id for r in d.where("candidate").collect()}
    assert ids(a) == ids(b)


def test_quantiles_interpolate_like_numpy(spark):
    values = [0.5, 1.0, 3.0, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "rating double")
    got = split.exact_quantiles(df, "rating")
    assert got == pytest.approx(list(np.quantile(values, [0, 0.25, 0.5, 0.75])))


def test_stratum_counts_only_rising_cuts(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0]], "y double")
    got = [r.s for r in df.select(split.stratum_of("y", [1.0, 1.0, 3.0, 3.0]).alias("s")).collect()]
    assert got == [0, 0, 0, 1]
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 2.5, 3.2, 4.0]], "y double")
    got = [r.s for r in df.select(split.stratum_of("y", [1.0, 2.0, 3.0, 3.5]).alias("s")).collect()]
    assert got == [0, 0, 1, 2, 3]


def test_repair_moves_rows_of_unseen_users_and_films(spark):
    rows = [(1, 100, 10, False), (2, 100, 11, True),   # user 100 seen, film 11 unseen
            (3, 200, 10, True), (4, 200, 10, True),    # user 200 only held out: both move back
            (5, 300, 10, False), (6, 300, 10, True)]   # stays in val
    df = spark.createDataFrame(rows, "rating_id long, user_id long, item_id long, candidate boolean")
    got = {r.rating_id: (r.split, r.user_unseen, r.item_unseen)
           for r in split.repair_coverage(df).collect()}
    assert got[2] == ("dev", False, True)
    assert got[3] == ("dev", True, False) and got[4] == ("dev", True, False)
    assert got[6] == ("val", False, False)
    assert got[1][0] == got[5][0] == "dev"


def test_integral_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = [int(v) for v in rng.integers(-10**12, 10**12, 2001)] + [5, 5, 5, -(2 ** 63) + 1, 2 ** 63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "item_id long")
    q = split.exact_quantiles(df, "item_id")
    assert q == pytest.approx(list(np.quantile(np.array(values, dtype=float), [0, 0.25, 0.5, 0.75])))


def test_a_row_is_hashed_once_to_draw_it(spark):
    df = spark.range(100).select(F.col("id").alias("rating_id"), (F.col("id") % 4).alias("stratum"))
    drawn, _ = split.draw_stratified(df, stratum="stratum", key="rating_id", percent=7, seed=1)
    assert drawn._jdf.queryExecution().optimizedPlan().toString().count("md5(") == 1
