"""Approximate summaries of the usable ratings, cheap at full scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import is_half_star
from halfstar.operators.sketches import approx_quantiles, distinct_estimate, heavy_hitters, null_safe_key
from halfstar.plans.data import RatingData
from halfstar.plans.sql_parts import USABLE_CTE


def approx_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users, films, genre strings and user-genre cells.

    Reads the raw ratings in one pass: distinct counts ignore repeated
    deliveries, so no de-duplication shuffle is needed.  The catalogue join
    supplies genres (null for a missing film, counted as one value).
    """
    data = RatingData(spark, data_dir)
    rows = (data.ratings().where(is_half_star("rating")).select("user_id", "item_id")
            .join(data.titles().select("item_id", "genres"), "item_id", "left"))
    return rows.agg(distinct_estimate(F.col("user_id")).alias("users_est"),
                    distinct_estimate(F.col("item_id")).alias("items_est"),
                    distinct_estimate(null_safe_key("genres")).alias("genres_est"),
                    distinct_estimate(F.xxhash64(F.col("user_id"), null_safe_key("genres"))).alias("cells_est"))


EXACT_DATASET_COUNTS_SQL = "WITH " + USABLE_CTE + """
SELECT count(DISTINCT user_id)::DOUBLE AS users_est, count(DISTINCT item_id)::DOUBLE AS items_est,
       (SELECT count(*) FROM (SELECT DISTINCT genres FROM rated))::DOUBLE AS genres_est,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, genres FROM rated))::DOUBLE AS cells_est
FROM rated
"""


def approx_item_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the film id over dev (rank error at most 1/10,000)."""
    return approx_quantiles(RatingData(spark, data_dir).dev(), "item_id", [25, 50, 75])


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films holding at least 1% of usable ratings, with estimated counts."""
    return heavy_hitters(RatingData(spark, data_dir).usable(), "item_id", 0.01)


EXACT_ITEM_COUNTS_SQL = "WITH " + USABLE_CTE + """,
c AS (SELECT item_id, count(*) AS n FROM usable GROUP BY item_id)
SELECT item_id, n, n / (SELECT count(*) FROM usable) AS share, (SELECT count(*) FROM usable) AS total FROM c
"""
