"""Jobs that fit, score, evaluate and export the additive model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar import session
from halfstar.functions.columns import rmse
from halfstar.operators.model import AdditiveModel, cell_effect_expr, user_effect_expr
from halfstar.plans.data import FINAL_LAM_UG, FINAL_LAM_USER, RatingData
from halfstar.operators.tune import GRID, select_lambda, shrinkage_curve
from halfstar.plans.sql_parts import FINAL_CTE, HOLDOUT_CTE, TUNING_CTE, model_cte, score_cte

TARGET_RMSE = 0.86490
STAGES = ["mean", "item", "user", "user_genre"]


# -- the effects -------------------------------------------------------------

def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean dev rating that every prediction starts from: ``n, mu``."""
    dev = RatingData(spark, data_dir).dev()
    return dev.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mu"))


GLOBAL_MEAN_SQL = "WITH " + HOLDOUT_CTE + """
SELECT count(*) AS n, avg(rating) AS mu FROM dev
"""


def baseline_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable rating scored by the dev mean alone."""
    data = RatingData(spark, data_dir)
    mu = data.dev_stats.mu
    return data.holdout().select("rating_id", "split", F.lit(mu).alias("mu"),
                                 (F.col("rating") - F.lit(mu)).alias("residual"))


BASELINE_RESIDUALS_SQL = "WITH " + HOLDOUT_CTE + """,
m AS (SELECT avg(rating) AS mu FROM dev)
SELECT rating_id, split, mu, rating - mu AS residual FROM holdout, m
"""


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unshrunk film effect: each film's mean dev residual after the mean."""
    return RatingData(spark, data_dir).dev_stats.items.select("item_id", "n", "effect")


ITEM_EFFECTS_SQL = "WITH " + HOLDOUT_CTE + model_cte("m", "dev", 0, 0) + """
SELECT item_id, n, b_item AS effect FROM m_item
"""


def _user_effects(spark, data_dir, lam_user):
    return RatingData(spark, data_dir).dev_stats.model(lam_user, 0).users \
        .select("user_id", "n", "effect")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unshrunk user effect after the mean and film effect."""
    return _user_effects(spark, data_dir, 0)


USER_EFFECTS_SQL = "WITH " + HOLDOUT_CTE + model_cte("m", "dev", 0, 0) + """
SELECT user_id, n, b_user AS effect FROM m_user
"""


def user_effects_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """User effect shrunk toward zero with shrinkage 5."""
    return _user_effects(spark, data_dir, FINAL_LAM_USER)


USER_EFFECTS_REGULARIZED_SQL = "WITH " + HOLDOUT_CTE + model_cte("m", "dev", 5, 0) + """
SELECT user_id, n, b_user AS effect FROM m_user
"""


def _cell_effects(spark, data_dir, lam_user, lam_ug):
    return RatingData(spark, data_dir).dev_stats.model(lam_user, lam_ug).cells \
        .select("user_id", "genres", "n", "effect")


def user_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unshrunk user-by-genre effect after the mean, film and unshrunk user effects."""
    return _cell_effects(spark, data_dir, 0, 0)


USER_GENRE_EFFECTS_SQL = "WITH " + HOLDOUT_CTE + model_cte("m", "dev", 0, 0) + """
SELECT user_id, genres, n, b_ug AS effect FROM m_cell
"""


def user_genre_effects_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-by-genre effect shrunk with 5, after the user effect shrunk with 5."""
    return _cell_effects(spark, data_dir, FINAL_LAM_USER, FINAL_LAM_UG)


USER_GENRE_EFFECTS_REGULARIZED_SQL = "WITH " + HOLDOUT_CTE + model_cte("m", "dev", 5, 5) + """
SELECT user_id, genres, n, b_ug AS effect FROM m_cell
"""


# -- the final model -----------------------------------------------------------

def _val_scored(data: RatingData) -> DataFrame:
    rows = data.val().select("rating_id", "user_id", "item_id", "genres", "rating")
    return data.dev_stats.score(rows, FINAL_LAM_USER, FINAL_LAM_UG)


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every val row scored by the final model, each effect shown."""
    return _val_scored(RatingData(spark, data_dir)).select(
        "rating_id", "user_id", "item_id", "genres", "rating", "mu", "b_item", "b_user", "b_ug",
        "prediction", "residual")


PREDICTIONS_SQL = "WITH " + FINAL_CTE + """
SELECT rating_id, user_id, item_id, genres, rating, mu, b_item, b_user, b_ug, prediction, residual
FROM val_scored
"""


def train_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final model on dev (shrinkage 5 and 5), write it and the scored
    val rows, and report ``split, n, rmse`` for dev and val."""
    data = RatingData(spark, data_dir)
    model_dir = data.saved_final_model()
    model = AdditiveModel.load(spark, model_dir)
    rows = data.holdout().select("rating_id", "user_id", "item_id", "genres", "rating", "split")
    scored = model.transform(rows)
    scored_val = session.materialize(
        spark, "scored_val", [model_dir],
        lambda: scored.where(F.col("split") == "val")
        .select("rating_id", "user_id", "item_id", "genres", "rating", "prediction", "residual"))
    dev_part = scored.where(F.col("split") == "dev").select("split", "rating", "prediction")
    val_part = scored_val.select(F.lit("val").alias("split"), "rating", "prediction")
    return (dev_part.unionByName(val_part).groupBy("split")
            .agg(F.count(F.lit(1)).alias("n"), rmse("rating", "prediction").alias("rmse")))


TRAIN_FINAL_MODEL_SQL = "WITH " + HOLDOUT_CTE + model_cte("fm", "dev", 5, 5) \
    + score_cte("all_scored", "fm", "holdout") + """
SELECT split, count(*) AS n, sqrt(avg(residual * residual)) AS rmse FROM all_scored GROUP BY split
"""


def effect_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final model as tables (with its shrinkage and training set)
    and return its entries as read back from them."""
    data = RatingData(spark, data_dir)
    return AdditiveModel.load(spark, data.saved_final_model()).entries()


EFFECT_TABLES_EXPORT_SQL = "WITH " + HOLDOUT_CTE + model_cte("fm", "dev", 5, 5) + """
SELECT 'mean' AS effect, NULL::BIGINT AS item_id, NULL::BIGINT AS user_id, NULL::VARCHAR AS genres,
       mu AS value, n FROM fm_mu
UNION ALL SELECT 'item', item_id, NULL, NULL, b_item, n FROM fm_item
UNION ALL SELECT 'user', NULL, user_id, NULL, b_user, n FROM fm_user
UNION ALL SELECT 'user_genre', NULL, user_id, genres, b_ug, n FROM fm_cell
"""


def load_model_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score val from the saved model tables, without refitting."""
    data = RatingData(spark, data_dir)
    model = AdditiveModel.load(spark, data.saved_final_model())
    rows = data.val().select("rating_id", "user_id", "item_id", "genres", "rating")
    return model.transform(rows).select("rating_id", "prediction", "residual")


LOAD_MODEL_AND_SCORE_SQL = "WITH " + FINAL_CTE + """
SELECT rating_id, prediction, residual FROM val_scored
"""


# -- staged evaluation -----------------------------------------------------------

def evaluate_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev and val RMSE of six models: mean, +item, +user, +user-genre
    unshrunk, and mean+item+user(5), all four (5, 5).  One attach of the dev
    statistics serves all six; the stage table is written."""
    data = RatingData(spark, data_dir)
    stats = data.dev_stats
    rows = data.holdout().select("user_id", "item_id", "genres", "rating", "split")
    att = stats.attach(rows).withColumn("mu", F.lit(stats.mu))
    base = F.col("mu") + F.col("b_item")
    preds = {
        "mean": F.col("mu"),
        "item": base,
        "user": base + user_effect_expr(0),
        "user_genre": base + user_effect_expr(0) + cell_effect_expr(0, 0),
        "user_5": base + user_effect_expr(5),
        "user_genre_5_5": base + user_effect_expr(5) + cell_effect_expr(5, 5),
    }
    wide = att.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                    *[rmse("rating", p).alias(k) for k, p in preds.items()])
    long = wide.unpivot(["split", "n"], list(preds), "stage", "rmse") \
        .select("stage", "split", "n", "rmse")
    return session.materialize(spark, "evaluate_stages", [data.base_dir, data._inputs], lambda: long)


EVALUATE_STAGES_SQL = "WITH " + HOLDOUT_CTE \
    + model_cte("m0", "dev", 0, 0) + model_cte("m5", "dev", 5, 5) \
    + score_cte("s0", "m0", "holdout") + score_cte("s5", "m5", "holdout") + """
SELECT 'mean' AS stage, split, count(*) AS n, sqrt(avg((rating - mu) ^ 2)) AS rmse FROM s0 GROUP BY split
UNION ALL SELECT 'item', split, count(*), sqrt(avg((rating - mu - b_item) ^ 2)) FROM s0 GROUP BY split
UNION ALL SELECT 'user', split, count(*), sqrt(avg((rating - mu - b_item - b_user) ^ 2)) FROM s0 GROUP BY split
UNION ALL SELECT 'user_genre', split, count(*), sqrt(avg(residual ^ 2)) FROM s0 GROUP BY split
UNION ALL SELECT 'user_5', split, count(*), sqrt(avg((rating - mu - b_item - b_user) ^ 2)) FROM s5 GROUP BY split
UNION ALL SELECT 'user_genre_5_5', split, count(*), sqrt(avg(residual ^ 2)) FROM s5 GROUP BY split
"""


def diagnose_overfit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unshrunk staged fit on the inner 70/30 split: train RMSE, test RMSE
    and their gap per stage."""
    data = RatingData(spark, data_dir)
    stats = data.inner_stats
    rows = data.tuning().select("user_id", "item_id", "genres", "rating", "part")
    att = stats.attach(rows).withColumn("mu", F.lit(stats.mu))
    base = F.col("mu") + F.col("b_item")
    preds = {
        "mean": F.col("mu"),
        "item": base,
        "user": base + user_effect_expr(0),
        "user_genre": base + user_effect_expr(0) + cell_effect_expr(0, 0),
    }
    wide = att.groupBy("part").agg(*[rmse("rating", p).alias(k) for k, p in preds.items()])
    long = wide.unpivot(["part"], list(preds), "stage", "rmse")
    return (long.groupBy("stage")
            .agg(F.max(F.when(F.col("part") == "train", F.col("rmse"))).alias("train_rmse"),
                 F.max(F.when(F.col("part") == "test", F.col("rmse"))).alias("test_rmse"))
            .select("stage", "train_rmse", "test_rmse",
                    (F.col("test_rmse") - F.col("train_rmse")).alias("gap")))


DIAGNOSE_OVERFIT_SQL = "WITH " + TUNING_CTE + model_cte("m0", "inner_train", 0, 0) \
    + score_cte("s0", "m0", "tuning") + """,
per_part AS (
  SELECT part,
         sqrt(avg((rating - mu) ^ 2)) AS r_mean,
         sqrt(avg((rating - mu - b_item) ^ 2)) AS r_item,
         sqrt(avg((rating - mu - b_item - b_user) ^ 2)) AS r_user,
         sqrt(avg(residual ^ 2)) AS r_user_genre
  FROM s0 GROUP BY part
),
tr AS (SELECT * FROM per_part WHERE part = 'train'),
te AS (SELECT * FROM per_part WHERE part = 'test')
SELECT 'mean' AS stage, tr.r_mean AS train_rmse, te.r_mean AS test_rmse, te.r_mean - tr.r_mean AS gap FROM tr, te
UNION ALL SELECT 'item', tr.r_item, te.r_item, te.r_item - tr.r_item FROM tr, te
UNION ALL SELECT 'user', tr.r_user, te.r_user, te.r_user - tr.r_user FROM tr, te
UNION ALL SELECT 'user_genre', tr.r_user_genre, te.r_user_genre, te.r_user_genre - tr.r_user_genre FROM tr, te
"""


# -- shrinkage sweeps ------------------------------------------------------------

def _sweep(data: RatingData, which: str) -> DataFrame:
    """Inner-test RMSE for each shrinkage in 1..10 from the inner-train statistics."""
    rows = data.inner_test().select("user_id", "item_id", "genres", "rating")
    return shrinkage_curve(data.inner_stats, rows, which, lam_user=FINAL_LAM_USER)


def sweep_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-test RMSE of mean + film + user for user shrinkage 1..10."""
    return _sweep(RatingData(spark, data_dir), "user")


def _sweep_sql(which: str) -> str:
    parts = []
    for lam in GRID:
        if which == "user":
            body = model_cte(f"u{lam}", "inner_train", lam, 0) \
                + score_cte(f"su{lam}", f"u{lam}", "inner_test", with_cell=False)
        else:
            body = model_cte(f"u{lam}", "inner_train", 5, lam) + score_cte(f"su{lam}", f"u{lam}", "inner_test")
        parts.append(body)
    select = "\nUNION ALL ".join(
        f"SELECT {lam} AS lam, sqrt(avg(residual ^ 2)) AS rmse FROM su{lam}" for lam in GRID)
    return "WITH " + TUNING_CTE + "".join(parts) + "\n" + select + "\n"


SWEEP_USER_SQL = _sweep_sql("user")


def sweep_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-test RMSE of the full model for user-genre shrinkage 1..10, user 5."""
    return _sweep(RatingData(spark, data_dir), "user_genre")


SWEEP_USER_GENRE_SQL = _sweep_sql("user_genre")


def tune_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tuning curves with the best value of each flagged (smallest lam on
    a tie); the curves are written.  The final model keeps 5 and 5."""
    data = RatingData(spark, data_dir)
    curves = (_sweep(data, "user").withColumn("effect", F.lit("user"))
              .unionByName(_sweep(data, "user_genre").withColumn("effect", F.lit("user_genre"))))
    out = select_lambda(curves).select("effect", "lam", "rmse", "best")
    return session.materialize(spark, "tune_shrinkage", [data._inputs], lambda: out)


# -- diagnosis ---------------------------------------------------------------------

def _inner_unshrunk_scored(data: RatingData, rows: DataFrame) -> DataFrame:
    stats = data.inner_stats
    att = stats.attach(rows)
    pred = F.lit(stats.mu) + F.col("b_item") + user_effect_expr(0) + cell_effect_expr(0, 0)
    return att.withColumn("prediction", pred).withColumn("residual", F.col("rating") - pred)


def top_residuals(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """The ``k`` inner-test ratings the unshrunk full model under-predicts most.

    A top-k over the scored rows: Spark keeps ``k`` rows per partition and
    merges them, without a global sort.  Residuals equal to 9 decimals tie
    and go by rating_id.
    """
    data = RatingData(spark, data_dir)
    rows = data.inner_test().select("rating_id", "user_id", "item_id", "genres", "rating")
    scored = _inner_unshrunk_scored(data, rows)
    top = scored.orderBy(F.round("residual", 9).desc(), F.col("rating_id").asc()).limit(k)
    w = Window.orderBy(F.round("residual", 9).desc(), F.col("rating_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "rating_id", "user_id",
                      "item_id", "genres", "rating", "prediction", "residual")


TOP_RESIDUALS_SQL = "WITH " + TUNING_CTE + model_cte("m0", "inner_train", 0, 0) \
    + score_cte("s0", "m0", "inner_test") + """
SELECT row_number() OVER (ORDER BY round(residual, 9) DESC, rating_id) AS rank,
       rating_id, user_id, item_id, genres, rating, prediction, residual
FROM s0 ORDER BY round(residual, 9) DESC, rating_id LIMIT 6
"""


def cell_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inner train and test rating in the cell of the worst residual."""
    data = RatingData(spark, data_dir)
    worst = top_residuals(spark, data_dir, 1).select(
        F.col("user_id").alias("_w_user"), F.col("genres").alias("_w_genres"))
    rows = data.tuning().select("rating_id", "part", "user_id", "item_id", "genres", "rating")
    cell = rows.join(F.broadcast(worst), (F.col("user_id") == F.col("_w_user"))
                     & F.col("genres").eqNullSafe(F.col("_w_genres")), "left_semi")
    return _inner_unshrunk_scored(data, cell).select(
        "rating_id", "part", "item_id", "rating", "prediction", "residual")


CELL_DRILLDOWN_SQL = "WITH " + TUNING_CTE + model_cte("m0", "inner_train", 0, 0) \
    + score_cte("s0", "m0", "inner_test") + score_cte("sall", "m0", "tuning") + """,
worst AS (SELECT user_id, genres FROM s0 ORDER BY round(residual, 9) DESC, rating_id LIMIT 1)
SELECT s.rating_id, s.part, s.item_id, s.rating, s.prediction, s.residual
FROM sall s, worst w WHERE s.user_id = w.user_id AND s.genres IS NOT DISTINCT FROM w.genres
"""


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final val RMSE, a band of twice the RMSE, the coefficient of variation
    and whether RMSE beats the target."""
    scored = _val_scored(RatingData(spark, data_dir))
    agg = scored.agg(rmse("rating", "prediction").alias("rmse"), F.avg("rating").alias("mean_rating"))
    return agg.select("rmse", (F.lit(2.0) * F.col("rmse")).alias("band"), "mean_rating",
                      (F.col("rmse") / F.col("mean_rating")).alias("cv"),
                      F.lit(TARGET_RMSE).alias("target"),
                      (F.col("rmse") < F.lit(TARGET_RMSE)).alias("meets_target"))


ERROR_SUMMARY_SQL = "WITH " + FINAL_CTE + """,
e AS (SELECT sqrt(avg(residual ^ 2)) AS rmse, avg(rating) AS mean_rating FROM val_scored)
SELECT rmse, 2 * rmse AS band, mean_rating, rmse / mean_rating AS cv, 0.86490 AS target,
       rmse < 0.86490 AS meets_target FROM e
"""


def unseen_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Val rows whose user-genre cell has no dev row (null genres match only null)."""
    data = RatingData(spark, data_dir)
    cells = data.dev_stats.cells.select(F.col("user_id").alias("_c_user"),
                                        F.col("genres").alias("_c_genres"))
    val = data.val().select("rating_id", "user_id", "item_id", "genres")
    return val.join(cells, (F.col("user_id") == F.col("_c_user"))
                    & F.col("genres").eqNullSafe(F.col("_c_genres")), "left_anti")


UNSEEN_KEY_ROWS_SQL = "WITH " + HOLDOUT_CTE + """
SELECT v.rating_id, v.user_id, v.item_id, v.genres FROM val v
WHERE NOT EXISTS (SELECT 1 FROM dev d WHERE d.user_id = v.user_id
                  AND d.genres IS NOT DISTINCT FROM v.genres)
"""


def worst_cells(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` user-genre cells with the largest total squared val error
    under the final model, with their val and dev support."""
    data = RatingData(spark, data_dir)
    scored = _val_scored(data)
    per_cell = scored.groupBy("user_id", "genres").agg(
        F.count(F.lit(1)).alias("n_val"), F.sum(F.col("residual") * F.col("residual")).alias("sse"))
    dev_cells = data.dev_stats.cells.select(F.col("user_id").alias("_c_user"),
                                            F.col("genres").alias("_c_genres"), F.col("n").alias("_n_dev"))
    joined = per_cell.join(dev_cells, (F.col("user_id") == F.col("_c_user"))
                           & F.col("genres").eqNullSafe(F.col("_c_genres")), "left")
    # sse equal to 9 significant digits tie: round the mantissa, keep the exponent
    scale = F.pow(F.lit(10.0), F.floor(F.log10("sse")))
    sse_key = F.when(F.col("sse") > 0, F.round(F.col("sse") / scale, 8) * scale) \
        .otherwise(F.col("sse"))
    order = [sse_key.desc(), F.col("user_id").asc(), F.col("genres").asc_nulls_first()]
    top = joined.withColumn("_k", sse_key).orderBy(*order).limit(k)
    w = Window.orderBy(F.col("_k").desc(), F.col("user_id").asc(), F.col("genres").asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "genres", "n_val",
                      F.coalesce("_n_dev", F.lit(0)).cast("long").alias("n_dev"), "sse",
                      F.sqrt(F.col("sse") / F.col("n_val")).alias("rmse"))


WORST_CELLS_SQL = "WITH " + FINAL_CTE + """,
per_cell AS (
  SELECT user_id, genres, count(*) AS n_val, sum(residual * residual) AS sse
  FROM val_scored GROUP BY user_id, genres
),
dev_cells AS (SELECT user_id, genres, count(*) AS n_dev FROM dev GROUP BY user_id, genres)
SELECT row_number() OVER (ORDER BY p.sse DESC, p.user_id, p.genres NULLS FIRST) AS rank,
       p.user_id, p.genres, p.n_val, coalesce(d.n_dev, 0) AS n_dev, p.sse, sqrt(p.sse / p.n_val) AS rmse
FROM per_cell p LEFT JOIN dev_cells d
  ON p.user_id = d.user_id AND p.genres IS NOT DISTINCT FROM d.genres
ORDER BY p.sse DESC, p.user_id, p.genres NULLS FIRST LIMIT 10
"""


# -- error breakdowns -------------------------------------------------------------

def rmse_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model val error per whole genre string (null a group of its own)."""
    scored = _val_scored(RatingData(spark, data_dir))
    return scored.groupBy("genres").agg(F.count(F.lit(1)).alias("n"), rmse("rating", "prediction").alias("rmse"),
                                        F.avg("residual").alias("mean_residual"))


RMSE_BY_GENRE_SQL = "WITH " + FINAL_CTE + """
SELECT genres, count(*) AS n, sqrt(avg(residual ^ 2)) AS rmse, avg(residual) AS mean_residual
FROM val_scored GROUP BY genres
"""


def rmse_by_rating_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model val error per true star value."""
    scored = _val_scored(RatingData(spark, data_dir))
    return scored.groupBy("rating").agg(F.count(F.lit(1)).alias("n"), rmse("rating", "prediction").alias("rmse"),
                                        F.avg("residual").alias("mean_residual"),
                                        F.avg("prediction").alias("mean_prediction"))


RMSE_BY_RATING_VALUE_SQL = "WITH " + FINAL_CTE + """
SELECT rating, count(*) AS n, sqrt(avg(residual ^ 2)) AS rmse, avg(residual) AS mean_residual,
       avg(prediction) AS mean_prediction
FROM val_scored GROUP BY rating
"""


def support_bucket(n: F.Column) -> F.Column:
    return (F.when(n == 0, "0").when(n == 1, "1").when(n <= 4, "2-4").when(n <= 9, "5-9")
            .when(n <= 19, "10-19").otherwise("20+"))


def rmse_by_cell_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model val error by the number of dev rows behind each row's cell."""
    data = RatingData(spark, data_dir)
    stats = data.dev_stats
    rows = data.val().select("user_id", "item_id", "genres", "rating")
    att = stats.attach(rows)
    pred = (F.lit(stats.mu) + F.col("b_item") + user_effect_expr(FINAL_LAM_USER)
            + cell_effect_expr(FINAL_LAM_USER, FINAL_LAM_UG))
    scored = att.withColumn("prediction", pred).withColumn("residual", F.col("rating") - pred)
    return (scored.groupBy(support_bucket(F.col("cell_n")).alias("support_bucket"))
            .agg(F.count(F.lit(1)).alias("n"), rmse("rating", "prediction").alias("rmse"),
                 F.avg("residual").alias("mean_residual")))


RMSE_BY_CELL_SUPPORT_SQL = "WITH " + FINAL_CTE + """,
dev_cells AS (SELECT user_id, genres, count(*) AS n_dev FROM dev GROUP BY user_id, genres),
b AS (
  SELECT v.*, coalesce(d.n_dev, 0) AS support FROM val_scored v LEFT JOIN dev_cells d
    ON v.user_id = d.user_id AND v.genres IS NOT DISTINCT FROM d.genres
)
SELECT CASE WHEN support = 0 THEN '0' WHEN support = 1 THEN '1' WHEN support <= 4 THEN '2-4'
            WHEN support <= 9 THEN '5-9' WHEN support <= 19 THEN '10-19' ELSE '20+' END AS support_bucket,
       count(*) AS n, sqrt(avg(residual ^ 2)) AS rmse, avg(residual) AS mean_residual
FROM b GROUP BY 1
"""


def _activity_bucket(n: F.Column) -> F.Column:
    return F.when(n <= 9, "1-9").when(n <= 49, "10-49").when(n <= 199, "50-199").otherwise("200+")


def rmse_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model val error by the number of dev ratings of each row's user."""
    data = RatingData(spark, data_dir)
    stats = data.dev_stats
    rows = data.val().select("user_id", "item_id", "genres", "rating")
    att = stats.attach(rows)
    pred = (F.lit(stats.mu) + F.col("b_item") + user_effect_expr(FINAL_LAM_USER)
            + cell_effect_expr(FINAL_LAM_USER, FINAL_LAM_UG))
    scored = att.withColumn("prediction", pred)
    return (scored.groupBy(_activity_bucket(F.col("user_n")).alias("activity_bucket"))
            .agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n"),
                 rmse("rating", "prediction").alias("rmse")))


RMSE_BY_USER_ACTIVITY_SQL = "WITH " + FINAL_CTE + """,
act AS (SELECT user_id, count(*) AS n_dev FROM dev GROUP BY user_id),
b AS (SELECT v.*, a.n_dev FROM val_scored v JOIN act a ON v.user_id = a.user_id)
SELECT CASE WHEN n_dev <= 9 THEN '1-9' WHEN n_dev <= 49 THEN '10-49' WHEN n_dev <= 199 THEN '50-199'
            ELSE '200+' END AS activity_bucket,
       count(DISTINCT user_id) AS n_users, count(*) AS n, sqrt(avg(residual ^ 2)) AS rmse
FROM b GROUP BY 1
"""


TUNE_SHRINKAGE_SQL = f"""
WITH curves AS (
  SELECT 'user' AS effect, lam, rmse FROM ({SWEEP_USER_SQL})
  UNION ALL
  SELECT 'user_genre' AS effect, lam, rmse FROM ({SWEEP_USER_GENRE_SQL})
)
SELECT effect, lam, rmse, row_number() OVER (PARTITION BY effect ORDER BY rmse, lam) = 1 AS best
FROM curves
"""


def user_taste_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Users grouped into ``k`` clusters of similar taste, from their dev
    ratings' residuals after the mean and film effect, per genre word."""
    from halfstar.operators.taste import cluster_users
    data = RatingData(spark, data_dir)
    rows = data.dev().select("user_id", "item_id", "genres", "rating")
    return cluster_users(rows, data.dev_stats, k=k)


def model_drift(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` model entries that moved most between the released model
    (fitted on dev, shrinkage 5 and 5, as saved) and the live model kept
    current by the refresh stream over every usable rating received.

    Entries are matched on ``(effect, item_id, user_id, genres)`` with null
    keys equal; an entry missing on one side counts as 0 there.  Changes equal
    to 9 decimals tie and go by the keys.
    """
    from halfstar.streaming.jobs import stream_model_refresh
    data = RatingData(spark, data_dir)
    released = AdditiveModel.load(spark, data.saved_final_model()).entries() \
        .select("effect", "item_id", "user_id", "genres", F.col("value").alias("released"))
    live = stream_model_refresh(spark, data_dir).select(
        F.col("effect").alias("_e"), F.col("item_id").alias("_i"), F.col("user_id").alias("_u"),
        F.col("genres").alias("_g"), F.col("value").alias("live"))
    cond = ((F.col("effect") == F.col("_e")) & F.col("item_id").eqNullSafe(F.col("_i"))
            & F.col("user_id").eqNullSafe(F.col("_u")) & F.col("genres").eqNullSafe(F.col("_g")))
    joined = released.join(live, cond, "full").select(
        F.coalesce("effect", "_e").alias("effect"), F.coalesce("item_id", "_i").alias("item_id"),
        F.coalesce("user_id", "_u").alias("user_id"),
        F.when(F.col("effect").isNotNull(), F.col("genres")).otherwise(F.col("_g")).alias("genres"),
        "released", "live",
        (F.coalesce("live", F.lit(0.0)) - F.coalesce("released", F.lit(0.0))).alias("change"))
    order = [F.round(F.abs("change"), 9).desc(), F.col("effect").asc(), F.col("item_id").asc_nulls_first(),
             F.col("user_id").asc_nulls_first(), F.col("genres").asc_nulls_first()]
    top = joined.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "effect", "item_id", "user_id", "genres", "released", "live", "change")


def _entries_sql(prefix: str, value: str) -> str:
    return f"""
  SELECT 'mean' AS effect, NULL::BIGINT AS item_id, NULL::BIGINT AS user_id, NULL::VARCHAR AS genres,
         mu AS {value} FROM {prefix}_mu
  UNION ALL SELECT 'item', item_id, NULL, NULL, b_item FROM {prefix}_item
  UNION ALL SELECT 'user', NULL, user_id, NULL, b_user FROM {prefix}_user
  UNION ALL SELECT 'user_genre', NULL, user_id, genres, b_ug FROM {prefix}_cell"""


MODEL_DRIFT_SQL = "WITH " + HOLDOUT_CTE + model_cte("rel", "dev", 5, 5) + model_cte("liv", "rated", 5, 5) + f""",
released AS ({_entries_sql("rel", "released")}),
live AS ({_entries_sql("liv", "live")}),
joined AS (
  SELECT coalesce(r.effect, l.effect) AS effect, coalesce(r.item_id, l.item_id) AS item_id,
         coalesce(r.user_id, l.user_id) AS user_id,
         CASE WHEN r.effect IS NOT NULL THEN r.genres ELSE l.genres END AS genres,
         r.released, l.live, coalesce(l.live, 0.0) - coalesce(r.released, 0.0) AS change
  FROM released r FULL OUTER JOIN live l
    ON r.effect = l.effect AND r.item_id IS NOT DISTINCT FROM l.item_id
   AND r.user_id IS NOT DISTINCT FROM l.user_id AND r.genres IS NOT DISTINCT FROM l.genres
)
SELECT row_number() OVER (ORDER BY round(abs(change), 9) DESC, effect, item_id NULLS FIRST,
                          user_id NULLS FIRST, genres NULLS FIRST) AS rank,
       effect, item_id, user_id, genres, released, live, change
FROM joined
ORDER BY round(abs(change), 9) DESC, effect, item_id NULLS FIRST, user_id NULLS FIRST, genres NULLS FIRST
LIMIT 20
"""
