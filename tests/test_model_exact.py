"""The additive model on a twelve-row case with hand-checkable fractions."""

import math
from fractions import Fraction as Fr

import pytest
from pyspark.sql import functions as F

from halfstar.functions.columns import rmse
from halfstar.operators.model import (AdditiveModel, cell_effect_expr, fit_statistics,
                                      fit_statistics_from_counts, user_effect_expr)

SCHEMA = "user_id long, item_id long, rating double, genres string"
TRAIN = [(1, 10, 5.0, "A"), (1, 20, 3.0, "B"), (1, 30, 4.0, "A"), (2, 10, 4.0, "A"),
         (2, 20, 1.0, "B"), (3, 20, 2.0, "B"), (3, 30, 5.0, "A"), (3, 10, 4.0, "A")]
# seen keys; a new film; a new user; both new
TEST = [(2, 30, 3.5, "A"), (1, 40, 3.0, "C"), (4, 10, 5.0, "A"), (4, 40, 2.0, "C")]

EXPECTED = {
    0: {"user": {1: Fr(7, 18), 2: Fr(-2, 3), 3: Fr(1, 18)},
        "cell": {(1, "A"): Fr(-11, 36), (1, "B"): Fr(11, 18), (2, "A"): Fr(1, 3),
                 (2, "B"): Fr(-1, 3), (3, "A"): Fr(1, 36), (3, "B"): Fr(-1, 18)},
        "pred": [Fr(25, 6), Fr(35, 9), Fr(13, 3), Fr(7, 2)],
        "train": [1.322876, 0.629153, 0.476290, 0.358430],
        "test": [1.089725, 0.993031, 0.948114, 0.991087]},
    5: {"user": {1: Fr(7, 48), 2: Fr(-4, 21), 3: Fr(1, 48)},
        "cell": {(1, "A"): Fr(-1, 56), (1, "B"): Fr(41, 288), (2, "A"): Fr(-1, 42),
                 (2, "B"): Fr(-17, 126), (3, "A"): Fr(1, 56), (3, "B"): Fr(-1, 288)},
        "pred": [Fr(30, 7), Fr(175, 48), Fr(13, 3), Fr(7, 2)],
        "train": [1.322876, 0.629153, 0.553305, 0.501495],
        "test": [1.089725, 0.993031, 0.970422, 0.965517]},
}


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)


@pytest.fixture(scope="module")
def stats(frames):
    return fit_statistics(frames[0])


def close(a, b, tol=1e-12):
    return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)


def test_mean_and_film_effects(stats):
    assert close(stats.mu, Fr(7, 2))
    items = {r.item_id: r.effect for r in stats.items.collect()}
    assert close(items[10], Fr(5, 6)) and close(items[20], Fr(-3, 2)) and close(items[30], 1)


@pytest.mark.parametrize("lam", [0, 5])
def test_user_and_cell_effects(stats, lam):
    model = stats.model(lam, lam)
    users = {r.user_id: r.effect for r in model.users.collect()}
    cells = {(r.user_id, r.genres): r.effect for r in model.cells.collect()}
    for k, v in EXPECTED[lam]["user"].items():
        assert close(users[k], v)
    for k, v in EXPECTED[lam]["cell"].items():
        assert close(cells[k], v)


@pytest.mark.parametrize("lam", [0, 5])
def test_predictions_with_unseen_keys(frames, stats, lam):
    scored = stats.model(lam, lam).transform(frames[1]).collect()
    by_key = {(r.user_id, r.item_id): r for r in scored}
    for (u, i, _, _), want in zip(TEST, EXPECTED[lam]["pred"]):
        assert close(by_key[(u, i)].prediction, want)
        assert close(by_key[(u, i)].residual, by_key[(u, i)].rating - by_key[(u, i)].prediction)
    assert len(scored) == len(TEST)


@pytest.mark.parametrize("lam", [0, 5])
def test_staged_rmse(frames, stats, lam):
    base = F.lit(stats.mu) + F.col("b_item")
    stages = [F.lit(stats.mu), base, base + user_effect_expr(lam),
              base + user_effect_expr(lam) + cell_effect_expr(lam, lam)]
    for rows, key in ((frames[0], "train"), (frames[1], "test")):
        att = stats.attach(rows)
        got = att.agg(*[rmse("rating", p) for p in stages]).first()
        for g, w in zip(got, EXPECTED[lam][key]):
            assert abs(g - w) < 5e-7


def test_shrinkage_zero_is_the_group_mean(frames, stats):
    users = {r.user_id: r.effect for r in stats.model(0, 0).users.collect()}
    train = frames[0].join(stats.items.select("item_id", F.col("effect").alias("b")), "item_id")
    means = {r.user_id: r.m for r in train.groupBy("user_id")
             .agg(F.avg(F.col("rating") - F.lit(stats.mu) - F.col("b")).alias("m")).collect()}
    assert all(close(users[u], means[u]) for u in means)


def test_counts_table_gives_the_same_model(frames, stats):
    counts = frames[0].groupBy("user_id", "genres", "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"))
    other = fit_statistics_from_counts(counts).model(5, 5)
    mine = stats.model(5, 5)
    a = {(r.effect, r.item_id, r.user_id, r.genres): r.value for r in mine.entries().collect()}
    b = {(r.effect, r.item_id, r.user_id, r.genres): r.value for r in other.entries().collect()}
    assert a.keys() == b.keys() and all(close(a[k], b[k]) for k in a)


def test_save_and_load_round_trip(spark, frames, stats, scratch):
    model = stats.model(5, 5)
    model.save(scratch + "/model", fitted_on="twelve-row case")
    loaded = AdditiveModel.load(spark, scratch + "/model")
    a = sorted(model.transform(frames[1]).select("prediction").collect())
    b = sorted(loaded.transform(frames[1]).select("prediction").collect())
    assert a == b and loaded.lam_user == 5 and loaded.lam_ug == 5


def test_null_genres_is_a_cell_apart_from_text_na(spark):
    train = spark.createDataFrame([(1, 10, 4.0, None), (1, 11, 2.0, "NA"), (1, 12, 3.0, "NA")], SCHEMA)
    model = fit_statistics(train).model(0, 0)
    cells = {r.genres: r.n for r in model.cells.collect()}
    assert cells == {None: 1, "NA": 2}
    scored = model.transform(spark.createDataFrame([(1, 10, 4.0, None)], SCHEMA)).first()
    null_cell = [r.effect for r in model.cells.collect() if r.genres is None][0]
    assert close(scored.b_ug, null_cell)


def test_predictions_are_not_clipped(spark):
    # mu = 19/6, b_item(10) = 11/6, b_user(1) = 1: the prediction for (1, 10) is 6
    train = spark.createDataFrame([(1, 20, 5.0, "A"), (2, 20, 3.0, "A"), (2, 10, 5.0, "A"),
                                   (3, 10, 5.0, "A"), (4, 30, 0.5, "A"), (4, 31, 0.5, "A")], SCHEMA)
    model = fit_statistics(train).model(0, 0)
    row = model.transform(spark.createDataFrame([(1, 10, 5.0, "A")], SCHEMA)).first()
    assert row.prediction == pytest.approx(6.0) and row.residual == pytest.approx(-1.0)
    unrated = model.transform(spark.createDataFrame([(1, 10, None, "A")], SCHEMA)).first()
    assert unrated.residual is None


def test_rmse_is_null_when_any_prediction_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (5.0, None)], "a double, f double")
    assert df.agg(rmse("a", "f")).first()[0] is None


def test_fit_rejects_null_ratings(spark):
    train = spark.createDataFrame([(1, 10, None, "A"), (1, 11, 3.0, "A")], SCHEMA)
    with pytest.raises(ValueError):
        fit_statistics(train)
