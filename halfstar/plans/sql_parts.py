"""Reference SQL building blocks (DuckDB dialect) for the jobs' own tests.

Each job module composes these CTEs into a plain, sequential statement of
what the job returns: a full sort per stratum for the draw, row-level sums
for the model.  The Spark jobs compute the same results another way
(prefix-bucket cut-offs, sufficient statistics), so agreement checks both.
Views are named after the tables: ``ratings``, ``titles``, ``rating_lines``.
"""

# Usable ratings: on the half-star scale, once per rating_id (copies are equal).
USABLE_CTE = """
usable AS (
  SELECT DISTINCT rating_id, user_id, item_id, rating, rated_at, received_at
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
rated AS (
  SELECT u.*, t.title, t.genres
  FROM usable u LEFT JOIN titles t ON u.item_id = t.item_id
)"""

# The 10% hold-out on rating quartiles, seed 1, with the one-pass coverage repair.
HOLDOUT_CTE = USABLE_CTE + """,
rating_cuts AS (
  SELECT quantile_cont(rating, 0.0) AS q0, quantile_cont(rating, 0.25) AS q1,
         quantile_cont(rating, 0.5) AS q2, quantile_cont(rating, 0.75) AS q3
  FROM usable
),
rating_strata AS (
  SELECT r.*,
         (CASE WHEN r.rating > c.q1 AND c.q1 > c.q0 THEN 1 ELSE 0 END
        + CASE WHEN r.rating > c.q2 AND c.q2 > c.q1 THEN 1 ELSE 0 END
        + CASE WHEN r.rating > c.q3 AND c.q3 > c.q2 THEN 1 ELSE 0 END) AS stratum
  FROM rated r, rating_cuts c
),
drawn AS (
  SELECT *,
         (row_number() OVER (PARTITION BY stratum ORDER BY md5('1:' || CAST(rating_id AS VARCHAR)), rating_id) - 1) * 100
           < count(*) OVER (PARTITION BY stratum) * 10 AS candidate
  FROM rating_strata
),
kept_users AS (SELECT DISTINCT user_id FROM drawn WHERE NOT candidate),
kept_items AS (SELECT DISTINCT item_id FROM drawn WHERE NOT candidate),
holdout AS (
  SELECT d.*,
         d.candidate AND d.user_id NOT IN (SELECT user_id FROM kept_users) AS user_unseen,
         d.candidate AND d.item_id NOT IN (SELECT item_id FROM kept_items) AS item_unseen,
         CASE WHEN d.candidate AND d.user_id IN (SELECT user_id FROM kept_users)
                   AND d.item_id IN (SELECT item_id FROM kept_items)
              THEN 'val' ELSE 'dev' END AS split
  FROM drawn d
),
dev AS (SELECT * FROM holdout WHERE split = 'dev'),
val AS (SELECT * FROM holdout WHERE split = 'val')"""

# The inner 30% tuning split of dev on film-id quartiles, seed 42, no repair.
TUNING_CTE = HOLDOUT_CTE + """,
item_cuts AS (
  SELECT quantile_cont(item_id, 0.0) AS q0, quantile_cont(item_id, 0.25) AS q1,
         quantile_cont(item_id, 0.5) AS q2, quantile_cont(item_id, 0.75) AS q3
  FROM dev
),
item_strata AS (
  SELECT d.rating_id, d.user_id, d.item_id, d.rating, d.genres,
         (CASE WHEN d.item_id > c.q1 AND c.q1 > c.q0 THEN 1 ELSE 0 END
        + CASE WHEN d.item_id > c.q2 AND c.q2 > c.q1 THEN 1 ELSE 0 END
        + CASE WHEN d.item_id > c.q3 AND c.q3 > c.q2 THEN 1 ELSE 0 END) AS tuning_stratum
  FROM dev d, item_cuts c
),
tuning AS (
  SELECT *,
         CASE WHEN (row_number() OVER (PARTITION BY tuning_stratum ORDER BY md5('42:' || CAST(rating_id AS VARCHAR)), rating_id) - 1) * 100
                   < count(*) OVER (PARTITION BY tuning_stratum) * 30
              THEN 'test' ELSE 'train' END AS part
  FROM item_strata
),
inner_train AS (SELECT * FROM tuning WHERE part = 'train'),
inner_test AS (SELECT * FROM tuning WHERE part = 'test')"""


def model_cte(prefix: str, train: str, lam_user: float, lam_ug: float) -> str:
    """CTEs fitting the additive model on view ``train`` in the plain sequential
    form: each effect is a group-by over row residuals of the ones before.

    Defines ``{prefix}_mu(mu, n)``, ``{prefix}_item(item_id, n, b_item)``,
    ``{prefix}_user(user_id, n, b_user)`` and
    ``{prefix}_cell(user_id, genres, n, b_ug)``.
    """
    p = prefix
    return f""",
{p}_mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM {train}),
{p}_item AS (
  SELECT item_id, count(*) AS n, avg(rating - mu) AS b_item
  FROM {train}, {p}_mu GROUP BY item_id
),
{p}_r1 AS (
  SELECT t.user_id, t.genres, t.rating - m.mu - i.b_item AS r1
  FROM {train} t, {p}_mu m, {p}_item i WHERE t.item_id = i.item_id
),
{p}_user AS (
  SELECT user_id, count(*) AS n, sum(r1) / (count(*) + {float(lam_user)}) AS b_user
  FROM {p}_r1 GROUP BY user_id
),
{p}_cell AS (
  SELECT r.user_id, r.genres, count(*) AS n, sum(r.r1 - u.b_user) / (count(*) + {float(lam_ug)}) AS b_ug
  FROM {p}_r1 r JOIN {p}_user u ON r.user_id = u.user_id
  GROUP BY r.user_id, r.genres
)"""


def score_cte(name: str, prefix: str, rows: str, *, with_cell: bool = True,
              with_user: bool = True) -> str:
    """CTE ``name`` scoring view ``rows`` with model ``prefix``: adds mu,
    b_item, b_user, b_ug (0 for unseen keys), prediction and residual."""
    p = prefix
    b_user = "coalesce(u.b_user, 0.0)" if with_user else "0.0"
    b_ug = "coalesce(c.b_ug, 0.0)" if with_cell else "0.0"
    return f""",
{name} AS (
  SELECT x.*, m.mu, coalesce(i.b_item, 0.0) AS b_item, {b_user} AS b_user, {b_ug} AS b_ug,
         m.mu + coalesce(i.b_item, 0.0) + {b_user} + {b_ug} AS prediction,
         x.rating - (m.mu + coalesce(i.b_item, 0.0) + {b_user} + {b_ug}) AS residual
  FROM {rows} x CROSS JOIN {p}_mu m
  LEFT JOIN {p}_item i ON x.item_id = i.item_id
  LEFT JOIN {p}_user u ON x.user_id = u.user_id
  LEFT JOIN {p}_cell c ON x.user_id = c.user_id AND x.genres IS NOT DISTINCT FROM c.genres
)"""


# The final model: fitted on dev with shrinkage 5 and 5; val scored.
FINAL_CTE = HOLDOUT_CTE + model_cte("fm", "dev", 5, 5) + score_cte("val_scored", "fm", "val")
