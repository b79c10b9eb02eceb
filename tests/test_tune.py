"""Shrinkage curves and the choice of shrinkage."""

import pytest
from pyspark.sql import functions as F

from halfstar.functions.columns import rmse
from halfstar.operators.model import fit_statistics
from halfstar.operators.tune import select_lambda, shrinkage_curve

SCHEMA = "user_id long, item_id long, rating double, genres string"
TRAIN = [(1, 10, 5.0, "A"), (1, 20, 3.0, "B"), (1, 30, 4.0, "A"), (2, 10, 4.0, "A"),
         (2, 20, 1.0, "B"), (3, 20, 2.0, "B"), (3, 30, 5.0, "A"), (3, 10, 4.0, "A"), (1, 20, 2.5, "B")]
TEST = [(2, 30, 3.5, "A"), (1, 40, 3.0, "C"), (4, 10, 5.0, "A"), (3, 20, 1.5, "B"), (1, 10, 4.5, "A")]


@pytest.mark.parametrize("effect", ["user", "user_genre"])
def test_each_curve_point_equals_a_refit(spark, effect):
    train, test = spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)
    stats = fit_statistics(train)
    curve = {r.lam: r.rmse for r in shrinkage_curve(stats, test, effect, grid=[1, 3, 7]).collect()}
    for lam, value in curve.items():
        model = fit_statistics(train).model(lam if effect == "user" else 5, lam if effect == "user_genre" else 0)
        scored = model.transform(test)
        if effect == "user":
            scored = scored.withColumn("prediction", F.col("prediction") - F.col("b_ug"))
        assert scored.agg(rmse("rating", "prediction")).first()[0] == pytest.approx(value, rel=1e-12)


def test_select_lambda_tolerance_and_ties(spark):
    curve = spark.createDataFrame(
        [("a", 1, 1.30), ("a", 2, 1.20), ("a", 3, 1.10), ("a", 4, 1.10), ("a", 5, 1.15),
         ("b", 1, 0.90), ("b", 2, 0.905), ("b", 3, 0.80)],
        "effect string, lam int, rmse double")
    best = {(r.effect, r.lam) for r in select_lambda(curve).where("best").collect()}
    assert best == {("a", 3), ("b", 3)}
    near = {(r.effect, r.lam) for r in select_lambda(curve, tolerance=0.101).where("best").collect()}
    assert near == {("a", 2), ("b", 1)}
