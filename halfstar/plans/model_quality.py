"""Jobs that ask how good the final model's predictions are: their order, their
likely error, and the shrinkage that the data call for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar import session
from halfstar.functions.columns import HALF_STARS
from halfstar.operators.ranks import ordered_pairs, smallest
from halfstar.plans.data import FINAL_LAM_UG, FINAL_LAM_USER, RatingData
from halfstar.plans.model_jobs import predictions, support_bucket, tune_shrinkage, TUNE_SHRINKAGE_SQL
from halfstar.plans.sql_parts import FINAL_CTE, HOLDOUT_CTE, TUNING_CTE, model_cte, score_cte


def ranking_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the final model puts two films of a user's val rows in the order
    that the user did: recommending needs the right order, not the right stars."""
    scored = predictions(spark, data_dir)
    return ordered_pairs(scored, "user_id", "rating", "prediction", HALF_STARS).where(F.col("n_pairs") > 0) \
        .select("user_id", F.col("n").alias("n_val"), "n_pairs", "agreement")


RANKING_AGREEMENT_SQL = "WITH " + FINAL_CTE + """,
p AS (SELECT user_id, rating_id, rating, round(prediction, 9) AS p FROM val_scored),
sizes AS (SELECT user_id, count(*) AS n_val FROM p GROUP BY user_id)
SELECT a.user_id, any_value(n_val) AS n_val, count(*) AS n_pairs,
       avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS agreement
FROM p a JOIN p b ON a.user_id = b.user_id AND a.rating > b.rating JOIN sizes s ON a.user_id = s.user_id
GROUP BY a.user_id
"""


def interval_widths(scored: DataFrame, share: int = 90) -> DataFrame:
    """Half-widths that hold ``share`` percent of new rows, per ``support_bucket``.

    ``scored`` has ``support_bucket`` and ``residual`` of rows that the model was not
    fitted on.  Of ``m`` absolute residuals the half-width is the one of rank
    ``share% * (m + 1)``, rounded up: this many of ``m + 1`` rows drawn alike lie
    within it.  A bucket too small for that rank uses all rows; if all are too few,
    their largest residual counts.  The bucket ``all`` stands for all rows.
    """
    sizes = scored.select(F.explode(F.array("support_bucket", F.lit("all"))).alias("support_bucket"),
                          F.abs("residual").alias("half_width"))
    ranked = smallest(sizes, "support_bucket", "half_width", F.ceil(F.lit(share) * (F.col("m") + 1) / 100))
    largest = scored.agg(F.max(F.abs("residual")).alias("largest"))
    of_all = ranked.where(F.col("support_bucket") == "all").select(F.col("half_width").alias("of_all"))
    return ranked.join(F.broadcast(of_all), how="left").join(F.broadcast(largest), how="left") \
        .select("support_bucket", "m", F.coalesce("half_width", "of_all", "largest").alias("half_width"))


def _bucketed(stats, rows: DataFrame) -> DataFrame:
    """``rows`` scored by the final model's settings, with the bucket of the rows
    behind each one's user-genre cell."""
    cells = stats.cells.select(F.col("user_id").alias("_u"), F.col("genres").alias("_g"), F.col("n").alias("_n"))
    return stats.score(rows, FINAL_LAM_USER, FINAL_LAM_UG) \
        .join(cells, (F.col("user_id") == F.col("_u")) & F.col("genres").eqNullSafe(F.col("_g")), "left") \
        .withColumn("support_bucket", support_bucket(F.coalesce("_n", F.lit(0)))).drop("_u", "_g", "_n")


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every val prediction with a range that holds the true rating nine times in
    ten, as wide as ratings with the same support need.

    The widths come from the inner test rows, scored by a model of the inner train
    rows; no val rating informs them.  They are written, and so is the share of val
    rows that each bucket's ranges cover.
    """
    data = RatingData(spark, data_dir)
    columns = ["rating_id", "user_id", "item_id", "genres", "rating"]
    widths = session.materialize(spark, "interval_widths", data._inputs, lambda: interval_widths(
        _bucketed(data.inner_stats, data.inner_test().select(columns))))
    of_all = widths.where(F.col("support_bucket") == "all").select(F.col("half_width").alias("of_all"))
    width, edge = F.coalesce("half_width", "of_all"), F.lit(1e-9)
    low, high = F.col("prediction") - width, F.col("prediction") + width

    def build() -> DataFrame:
        return _bucketed(data.dev_stats, data.val().select(columns)) \
            .join(F.broadcast(widths.drop("m")), "support_bucket", "left").join(F.broadcast(of_all), how="left") \
            .select("rating_id", "user_id", "item_id", "rating", "prediction", "support_bucket", low.alias("low"),
                    high.alias("high"), F.col("rating").between(low - edge, high + edge).alias("covered"))

    found = session.materialize(spark, "prediction_intervals", data._inputs, build)
    session.materialize(spark, "interval_coverage", data._inputs, lambda: found.rollup("support_bucket").agg(
        F.count("*").alias("n"), F.avg(F.col("covered").cast("int")).alias("covered")))
    return found


PREDICTION_INTERVALS_SQL = "WITH " + TUNING_CTE + model_cte("im", "inner_train", 5, 5) + score_cte("it", "im", "inner_test") \
    + model_cte("fm", "dev", 5, 5) + score_cte("vs", "fm", "val") + """,
bucket AS (
  SELECT i AS n, CASE WHEN i = 0 THEN '0' WHEN i = 1 THEN '1' WHEN i <= 4 THEN '2-4' WHEN i <= 9 THEN '5-9'
                      WHEN i <= 19 THEN '10-19' ELSE '20+' END AS support_bucket FROM range(21) r(i)
),
tested AS (
  SELECT b.support_bucket, abs(residual) AS e
  FROM it LEFT JOIN im_cell c ON it.user_id = c.user_id AND it.genres IS NOT DISTINCT FROM c.genres
  JOIN bucket b ON b.n = least(coalesce(c.n, 0), 20)
),
lists AS (SELECT support_bucket, list(e ORDER BY e) AS e FROM tested GROUP BY 1),
whole AS (SELECT list(e ORDER BY e) AS e FROM tested),
all_width AS (SELECT coalesce(e[((9 * (len(e) + 1) + 9) // 10)], e[len(e)]) AS w FROM whole)
SELECT v.rating_id, v.user_id, v.item_id, v.rating, v.prediction, b.support_bucket,
       v.prediction - coalesce(l.e[((9 * (len(l.e) + 1) + 9) // 10)], w) AS low,
       v.prediction + coalesce(l.e[((9 * (len(l.e) + 1) + 9) // 10)], w) AS high,
       abs(v.residual) <= coalesce(l.e[((9 * (len(l.e) + 1) + 9) // 10)], w) + 1e-9 AS covered
FROM vs v LEFT JOIN fm_cell c ON v.user_id = c.user_id AND v.genres IS NOT DISTINCT FROM c.genres
JOIN bucket b ON b.n = least(coalesce(c.n, 0), 20) LEFT JOIN lists l ON b.support_bucket = l.support_bucket CROSS JOIN all_width
"""


def variance_components(rows: DataFrame) -> DataFrame:
    """How much of the residuals ``r`` of ``rows`` (user_id, genres, r) belongs to users,
    to their genre tastes, and to chance: ``same``, ``apart`` and ``noise``.

    Two ratings of one user share the user's effect, and two of one cell (the user
    and the genre string) the cell's as well.  So the mean product of two residuals
    from one cell (``same``) and from two cells of a user (``apart``) estimate the
    variances.  Every cell, and every user, counts once.  A sum over all pairs is a
    square of sums less a sum of squares, so one aggregate per cell suffices.
    """
    r, n, s, q = F.col("r"), F.col("n"), F.col("s"), F.col("q")
    cells = rows.groupBy("user_id", "genres").agg(F.count("*").cast("double").alias("n"), F.sum("r").alias("s"), F.sum(r * r).alias("q"))
    users = cells.groupBy("user_id").agg(
        F.sum("n").alias("n"), F.sum("q").alias("q"), F.sum(F.when(n > 1, (s * s - q) / (n * (n - 1)))).alias("same"),
        F.count_if(n > 1).alias("n_same"), F.count("*").alias("n_cells"),
        (F.sum("s") * F.sum("s") - F.sum(s * s)).alias("products"), (F.sum("n") * F.sum("n") - F.sum(n * n)).alias("pairs"))
    same = F.try_divide(F.sum("same"), F.sum("n_same"))
    return users.agg(same.alias("same"), F.avg(F.when(F.col("n_cells") > 1, F.col("products") / F.col("pairs"))).alias("apart"),
                     (F.sum("q") / F.sum("n") - same).alias("noise"))


def estimate_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both shrinkage values as the ratio of noise to how much users and their genre
    tastes differ, beside the values that the grid of ``tune_shrinkage`` picks.
    They are only reported: the final model keeps 5 and 5."""
    data = RatingData(spark, data_dir)
    stats = data.dev_stats
    effects = stats.items.select("item_id", F.col("effect").alias("b_item"))
    rows = data.dev().join(effects, "item_id") \
        .select("user_id", "genres", (F.col("rating") - F.lit(stats.mu) - F.col("b_item")).alias("r"))
    both = F.array(F.struct(F.lit("user").alias("effect"), F.col("apart").alias("variance")),
                   F.struct(F.lit("user_genre").alias("effect"), (F.col("same") - F.col("apart")).alias("variance")))
    grid = tune_shrinkage(spark, data_dir).where("best").select("effect", F.col("lam").alias("grid_shrinkage"))
    return variance_components(rows).select("noise", F.inline(both)).join(grid, "effect", "left") \
        .select("effect", "variance", "noise",
                F.when((F.col("noise") > 0) & (F.col("variance") > 0), F.col("noise") / F.col("variance")).alias("shrinkage"),
                "grid_shrinkage")


ESTIMATE_SHRINKAGE_SQL = "WITH " + HOLDOUT_CTE + model_cte("m", "dev", 0, 0) + f""",
r AS (
  SELECT d.rating_id, d.user_id, d.genres, d.rating - mu - b_item AS r FROM dev d, m_mu, m_item i WHERE i.item_id = d.item_id
),
cells AS (SELECT user_id, genres, count(*)::DOUBLE AS n, sum(r) AS s, sum(r * r) AS q FROM r GROUP BY ALL),
same AS (SELECT avg((s * s - q) / (n * (n - 1))) AS v FROM cells WHERE n > 1),
per_user AS (
  SELECT (sum(s) ^ 2 - sum(s * s)) / (sum(n) ^ 2 - sum(n * n)) AS v FROM cells GROUP BY user_id HAVING count(*) > 1
),
found AS (
  SELECT same.v AS same, u.v AS apart, a.v - same.v AS noise
  FROM same, (SELECT avg(v) AS v FROM per_user) u, (SELECT avg(r * r) AS v FROM r) a
),
both_effects AS (SELECT 'user' AS effect, apart AS variance, noise FROM found
                 UNION ALL SELECT 'user_genre', same - apart, noise FROM found)
SELECT b.effect, variance, noise, CASE WHEN noise > 0 AND variance > 0 THEN noise / variance END AS shrinkage, lam AS grid_shrinkage
FROM both_effects b LEFT JOIN (SELECT * FROM ({TUNE_SHRINKAGE_SQL}) WHERE best) t ON b.effect = t.effect
"""
