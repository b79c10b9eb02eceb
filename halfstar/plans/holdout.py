"""Hold-out jobs: strata, the seeded draw, the coverage repair and the inner split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar import session
from halfstar.operators import split
from halfstar.plans.data import RatingData
from halfstar.plans.sql_parts import HOLDOUT_CTE, TUNING_CTE, USABLE_CTE


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile cut points of the usable ratings: ``q, value, is_cut``.

    Only cuts that rise above the previous value separate strata.
    """
    data = RatingData(spark, data_dir)
    values = split.exact_quantiles(data.usable(), "rating", (0.0, 0.25, 0.5, 0.75, 1.0))
    rows = []
    for i, (q, v) in enumerate(zip((0, 25, 50, 75, 100), values)):
        is_cut = q in (25, 50, 75) and v is not None and values[i - 1] is not None and v > values[i - 1]
        rows.append((q, v, bool(is_cut)))
    return session.literal_rows(spark, rows, "q int, value double, is_cut boolean")


RATING_STRATA_SQL = "WITH " + USABLE_CTE + """,
qs AS (
  SELECT quantile_cont(rating, 0.0) AS v0, quantile_cont(rating, 0.25) AS v25,
         quantile_cont(rating, 0.5) AS v50, quantile_cont(rating, 0.75) AS v75,
         quantile_cont(rating, 1.0) AS v100 FROM usable
)
SELECT 0 AS q, v0 AS value, false AS is_cut FROM qs
UNION ALL SELECT 25, v25, v25 > v0 FROM qs
UNION ALL SELECT 50, v50, v50 > v25 FROM qs
UNION ALL SELECT 75, v75, v75 > v50 FROM qs
UNION ALL SELECT 100, v100, false FROM qs
"""


def holdout_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 10% draw per rating stratum, before repair:
    ``rating_id, stratum, candidate``."""
    return RatingData(spark, data_dir).holdout().select("rating_id", "stratum", "candidate")


HOLDOUT_CANDIDATES_SQL = "WITH " + HOLDOUT_CTE + """
SELECT rating_id, stratum, candidate FROM drawn
"""


def build_holdout_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable rating labelled 'dev' or 'val', repaired so each val user
    and film occurs in dev; the labelled table is written to the work folder."""
    return RatingData(spark, data_dir).holdout().select("rating_id", "stratum", "split")


HOLDOUT_SPLITS_SQL = "WITH " + HOLDOUT_CTE + """
SELECT rating_id, stratum, split FROM holdout
"""


def repaired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawn candidates moved back to dev by the repair, and why."""
    h = RatingData(spark, data_dir).holdout()
    return (h.where(F.col("candidate") & (F.col("user_unseen") | F.col("item_unseen")))
            .select("rating_id", "user_id", "item_id", "user_unseen", "item_unseen"))


REPAIRED_ROWS_SQL = "WITH " + HOLDOUT_CTE + """
SELECT rating_id, user_id, item_id, user_unseen, item_unseen
FROM holdout WHERE user_unseen OR item_unseen
"""


def holdout_stratum_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stratum: bounds, usable rows, drawn rows and rows left in val."""
    data = RatingData(spark, data_dir)
    cuts = data.rating_cuts()
    h = data.holdout()
    sizes = (h.groupBy("stratum")
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count(F.when(F.col("candidate"), 1)).alias("n_candidates"),
                  F.count(F.when(F.col("split") == "val", 1)).alias("n_val")))
    rising = [cuts[k] for k in range(1, len(cuts)) if cuts[k] > cuts[k - 1]]
    bounds = session.literal_rows(
        spark,
        [(s, rising[s - 1] if s >= 1 else None, rising[s] if s < len(rising) else None)
         for s in range(len(rising) + 1)],
        "stratum int, lower double, upper double")
    return (sizes.join(bounds, "stratum", "left")
            .select("stratum", "lower", "upper", "n_rows", "n_candidates", "n_val"))


HOLDOUT_STRATUM_SIZES_SQL = "WITH " + HOLDOUT_CTE + """,
rising AS (
  SELECT list_filter([CASE WHEN q1 > q0 THEN q1 END, CASE WHEN q2 > q1 THEN q2 END,
                      CASE WHEN q3 > q2 THEN q3 END], lambda x: x IS NOT NULL) AS r
  FROM rating_cuts
)
SELECT h.stratum,
       CASE WHEN h.stratum = 0 THEN NULL ELSE r[h.stratum] END AS lower,
       CASE WHEN h.stratum >= len(r) THEN NULL ELSE r[h.stratum + 1] END AS upper,
       count(*) AS n_rows,
       count(*) FILTER (WHERE candidate) AS n_candidates,
       count(*) FILTER (WHERE split = 'val') AS n_val
FROM holdout h, rising
GROUP BY h.stratum, r
"""


def tuning_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev split 70/30 into inner train and test on film-id quartiles, seed 42,
    no repair: ``rating_id, stratum, part``."""
    t = RatingData(spark, data_dir).tuning()
    return t.select("rating_id", F.col("tuning_stratum").alias("stratum"), "part")


TUNING_SPLIT_SQL = "WITH " + TUNING_CTE + """
SELECT rating_id, tuning_stratum AS stratum, part FROM tuning
"""
