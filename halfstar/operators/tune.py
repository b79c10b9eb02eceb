"""Shrinkage tuning: error curves over a grid, from one pass, and the choice.

A group's residual sum and count do not depend on its own shrinkage, so the
statistics are attached to the test rows once and every grid point is an
expression over the same rows: one aggregate returns the whole curve, and
each point equals a full refit with that shrinkage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.columns import rmse
from halfstar.operators.model import EffectStatistics, cell_effect_expr, user_effect_expr

GRID = list(range(1, 11))


def shrinkage_curve(stats: EffectStatistics, test: DataFrame, effect: str, *,
                    grid: list[int] = GRID, lam_user: float = 5.0) -> DataFrame:
    """``lam, rmse`` over ``test`` (user_id, item_id, genres, rating).

    ``effect='user'``: mean + film + user effect with shrinkage ``lam``, no
    user-genre term.  ``effect='user_genre'``: mean + film + user effect with
    ``lam_user`` + user-genre effect with shrinkage ``lam``.
    """
    att = stats.attach(test)
    base = F.lit(stats.mu) + F.col("b_item")
    if effect == "user":
        preds = {str(lam): base + user_effect_expr(lam) for lam in grid}
    elif effect == "user_genre":
        preds = {str(lam): base + user_effect_expr(lam_user) + cell_effect_expr(lam_user, lam) for lam in grid}
    else:
        raise ValueError(f"unknown effect {effect!r}")
    wide = att.agg(*[rmse("rating", p).alias(k) for k, p in preds.items()])
    return (wide.unpivot([], list(preds), "lam", "rmse")
            .select(F.col("lam").cast("int").alias("lam"), "rmse"))


def select_lambda(curves: DataFrame, tolerance: float = 0.0, by: str = "effect") -> DataFrame:
    """Flag the chosen shrinkage of each curve as ``best``: the smallest
    ``lam`` whose RMSE is within ``tolerance`` of the curve's lowest RMSE
    (with tolerance 0, the lowest RMSE, the smallest ``lam`` on a tie)."""
    low = F.min("rmse").over(Window.partitionBy(by))
    near = F.col("rmse") <= low + F.lit(float(tolerance))
    first = F.min(F.when(near, F.col("lam"))).over(Window.partitionBy(by))
    return curves.withColumn("best", F.coalesce(F.col("lam") == first, F.lit(False)))
