"""Profiling and data-quality jobs over the rating history and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar import session
from halfstar.functions.columns import release_year as release_year_of, utc_day
from halfstar.operators import cleaning
from halfstar.operators.profile import genres_state, numeric_profile, text_profile
from halfstar.plans.data import RatingData
from halfstar.plans.sql_parts import HOLDOUT_CTE, USABLE_CTE

LATENESS_SECONDS = 86_400
TOP_ITEMS = 20


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the raw ratings table, copies and bad values included."""
    return numeric_profile(RatingData(spark, data_dir).ratings())


COLUMN_PROFILE_SQL = """
WITH r AS (SELECT rating_id::DOUBLE AS rating_id, user_id::DOUBLE AS user_id, item_id::DOUBLE AS item_id,
                  rating, epoch_us(rated_at) / 1e6 AS rated_at, epoch_us(received_at) / 1e6 AS received_at
           FROM ratings)
SELECT 'rating_id' AS column, 'bigint' AS type, count(*) AS n_rows, count(*) - count(rating_id) AS n_null,
       count(DISTINCT rating_id) AS n_distinct, min(rating_id) AS min_value, max(rating_id) AS max_value FROM r
UNION ALL SELECT 'user_id', 'bigint', count(*), count(*) - count(user_id), count(DISTINCT user_id), min(user_id), max(user_id) FROM r
UNION ALL SELECT 'item_id', 'bigint', count(*), count(*) - count(item_id), count(DISTINCT item_id), min(item_id), max(item_id) FROM r
UNION ALL SELECT 'rating', 'double', count(*), count(*) - count(rating), count(DISTINCT rating), min(rating), max(rating) FROM r
UNION ALL SELECT 'rated_at', 'timestamp', count(*), count(*) - count(rated_at), count(DISTINCT rated_at), min(rated_at), max(rated_at) FROM r
UNION ALL SELECT 'received_at', 'timestamp', count(*), count(*) - count(received_at), count(DISTINCT received_at), min(received_at), max(received_at) FROM r
"""


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the enriched dev set, one row per column; the profile is written."""
    data = RatingData(spark, data_dir)
    cat = session.lookup(data.titles().select("item_id", "title"))
    enriched = data.dev().join(cat, "item_id", "left").select(
        "rating_id", "user_id", "item_id", "rating", "rated_at", "title", "genres")
    return session.materialize(spark, "profile_dataset", [data._inputs],
                               lambda: text_profile(enriched))


PROFILE_DATASET_SQL = "WITH " + HOLDOUT_CTE + """
SELECT 'rating_id' AS column, 'bigint' AS type, count(*) AS n_rows, count(*) - count(rating_id) AS n_null,
       count(DISTINCT rating_id) + (count(*) > count(rating_id))::INT AS n_distinct FROM dev
UNION ALL SELECT 'user_id', 'bigint', count(*), count(*) - count(user_id), count(DISTINCT user_id) + (count(*) > count(user_id))::INT FROM dev
UNION ALL SELECT 'item_id', 'bigint', count(*), count(*) - count(item_id), count(DISTINCT item_id) + (count(*) > count(item_id))::INT FROM dev
UNION ALL SELECT 'rating', 'double', count(*), count(*) - count(rating), count(DISTINCT rating) + (count(*) > count(rating))::INT FROM dev
UNION ALL SELECT 'rated_at', 'timestamp', count(*), count(*) - count(rated_at), count(DISTINCT rated_at) + (count(*) > count(rated_at))::INT FROM dev
UNION ALL SELECT 'title', 'string', count(*), count(*) - count(title), count(DISTINCT title) + (count(*) > count(title))::INT FROM dev
UNION ALL SELECT 'genres', 'string', count(*), count(*) - count(genres), count(DISTINCT genres) + (count(*) > count(genres))::INT FROM dev
"""


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev rows and distinct users, films, genre strings and user-genre cells;
    a null genre string counts as a value of its own."""
    dev = RatingData(spark, data_dir).dev()
    return dev.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_distinct("user_id").alias("n_users"),
                   F.count_distinct("item_id").alias("n_items"),
                   F.count_distinct(F.struct("genres")).alias("n_genres"),
                   F.count_distinct(F.struct("user_id", "genres")).alias("n_cells"))


DATASET_COUNTS_SQL = "WITH " + HOLDOUT_CTE + """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       (SELECT count(*) FROM (SELECT DISTINCT genres FROM dev)) AS n_genres,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, genres FROM dev)) AS n_cells
FROM dev
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings per star value, with each value's share."""
    usable = RatingData(spark, data_dir).usable()
    counts = usable.groupBy("rating").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.select("rating", "n", (F.col("n") / F.lit(float(total))).alias("share"))


RATING_DISTRIBUTION_SQL = "WITH " + USABLE_CTE + """
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM usable) AS share
FROM usable GROUP BY rating
"""


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings per whole genre string, compared exactly."""
    usable = RatingData(spark, data_dir).usable()
    return usable.groupBy("genres").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"), F.avg("rating").alias("mean_rating"))


GENRE_PROFILE_SQL = "WITH " + USABLE_CTE + """
SELECT genres, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
FROM rated GROUP BY genres
"""


def item_popularity(spark: SparkSession, data_dir: str, k: int = TOP_ITEMS) -> DataFrame:
    """The ``k`` most rated films with title and mean rating.

    Counts are pre-aggregated per film (a blockbuster is one row after the
    map side), then a top-k keeps ``k`` rows per partition; only ``k`` titles
    are joined.
    """
    data = RatingData(spark, data_dir)
    per_item = data.usable().groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    top = per_item.orderBy(F.col("n").desc(), F.col("item_id").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("item_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    return (ranked.join(data.titles().select("item_id", "title"), "item_id", "left")
            .select("rank", "item_id", "title", "n", "mean_rating"))


ITEM_POPULARITY_SQL = "WITH " + USABLE_CTE + """,
per_item AS (SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM usable GROUP BY item_id),
top AS (SELECT row_number() OVER (ORDER BY n DESC, item_id) AS rank, * FROM per_item
        ORDER BY n DESC, item_id LIMIT 20)
SELECT rank, t.item_id, c.title, n, mean_rating FROM top t LEFT JOIN titles c ON t.item_id = c.item_id
"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: usable ratings, distinct films, mean rating, first and last time."""
    usable = RatingData(spark, data_dir).usable()
    return usable.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"), F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"))


USER_ACTIVITY_SQL = "WITH " + USABLE_CTE + """
SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM usable GROUP BY user_id
"""


def duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events delivered more than once, and whether the copies agree."""
    return cleaning.duplicate_deliveries(RatingData(spark, data_dir).ratings())


DUPLICATE_RATINGS_SQL = """
SELECT rating_id, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating, rated_at, received_at
                              FROM ratings r2 WHERE r2.rating_id = r.rating_id)) = 1 AS identical
FROM ratings r GROUP BY rating_id HAVING count(*) > 1
"""


def quarantine_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a missing or off-scale rating, with the reason; written as a table."""
    data = RatingData(spark, data_dir)
    return session.materialize(spark, "quarantine_ratings", [data._inputs],
                               lambda: cleaning.quarantined_ratings(data.ratings()))


QUARANTINE_RATINGS_SQL = """
SELECT DISTINCT rating_id, user_id, item_id, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'null_rating' ELSE 'off_scale' END AS reason
FROM ratings
WHERE rating IS NULL OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films rated but missing from the catalogue, with how much rating they carry."""
    data = RatingData(spark, data_dir)
    missing = data.usable().join(session.lookup(data.titles().select("item_id")), "item_id", "left_anti")
    return missing.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("n_users"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"))


ORPHAN_RATINGS_SQL = "WITH " + USABLE_CTE + """
SELECT item_id, count(*) AS n, count(DISTINCT user_id) AS n_users,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM usable WHERE item_id NOT IN (SELECT item_id FROM titles) GROUP BY item_id
"""


def late_ratings(spark: SparkSession, data_dir: str,
                 lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Usable events received more than ``lateness_seconds`` after they were
    made ('late') or before ('ahead')."""
    usable = RatingData(spark, data_dir).usable()
    delay = (F.unix_micros("received_at") - F.unix_micros("rated_at")) / F.lit(1_000_000.0)
    kind = F.when(delay > lateness_seconds, "late").when(delay < 0, "ahead")
    return (usable.select("rating_id", "user_id", "item_id", "rated_at", "received_at",
                          delay.alias("delay_seconds"), kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


LATE_RATINGS_SQL = "WITH " + USABLE_CTE + """,
d AS (SELECT *, (epoch_us(received_at) - epoch_us(rated_at)) / 1e6 AS delay_seconds FROM usable)
SELECT rating_id, user_id, item_id, rated_at, received_at, delay_seconds,
       CASE WHEN delay_seconds > 86400 THEN 'late' ELSE 'ahead' END AS kind
FROM d WHERE delay_seconds > 86400 OR delay_seconds < 0
"""


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating of each film (ties by larger rating_id), with
    the number of usable versions.  One partial aggregate: the latest row is
    the maximum of ``(rated_at, rating_id)``."""
    usable = RatingData(spark, data_dir).usable()
    latest = F.max(F.struct("rated_at", "rating_id", "rating"))
    return (usable.groupBy("user_id", "item_id")
            .agg(latest.alias("l"), F.count(F.lit(1)).alias("n_versions"))
            .select("user_id", "item_id", "l.rating", "l.rated_at", "l.rating_id", "n_versions"))


CURRENT_RATINGS_SQL = "WITH " + USABLE_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating_id DESC) AS rn,
             count(*) OVER (PARTITION BY user_id, item_id) AS n_versions FROM usable)
SELECT user_id, item_id, rating, rated_at, rating_id, n_versions FROM r WHERE rn = 1
"""


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's release year from a final ``(dddd)`` in its title."""
    t = RatingData(spark, data_dir).titles()
    return t.select("item_id", "title", release_year_of("title").alias("release_year"))


RELEASE_YEAR_SQL = """
SELECT item_id, title,
       CAST(NULLIF(regexp_extract(title, '\\(([0-9]{4})\\)[ ]*$', 1), '') AS INTEGER) AS release_year
FROM titles
"""


def title_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows flagged for a missing year or a missing, placeholder or
    irregular genre string."""
    t = RatingData(spark, data_dir).titles()
    return t.select("item_id", release_year_of("title").isNotNull().alias("has_year"),
                    F.length("title").alias("title_chars"),
                    genres_state("genres").alias("genres_state"))


TITLE_QUALITY_SQL = """
WITH p AS (SELECT *, string_split(genres, '|') AS parts FROM titles)
SELECT item_id,
       regexp_matches(title, '\\(([0-9]{4})\\)[ ]*$') AS has_year,
       length(title)::INTEGER AS title_chars,
       CASE WHEN genres IS NULL THEN 'null' WHEN genres = '' THEN 'empty'
            WHEN genres = '(none)' THEN 'placeholder'
            WHEN len(list_filter(parts, lambda x: x = '' OR x LIKE ' %' OR x LIKE '% '
                                        OR regexp_matches(x, '^\\p{Ll}'))) > 0
              OR len(list_filter(range(2, len(parts) + 1), lambda i: parts[i - 1] >= parts[i])) > 0
            THEN 'irregular' ELSE 'ok' END AS genres_state
FROM p
"""


def ratings_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings and their mean per film release year (null: no year or no film)."""
    e = RatingData(spark, data_dir).enriched()
    return e.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"))


RATINGS_BY_RELEASE_YEAR_SQL = "WITH " + USABLE_CTE + """
SELECT CAST(NULLIF(regexp_extract(title, '\\(([0-9]{4})\\)[ ]*$', 1), '') AS INTEGER) AS release_year,
       count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
FROM rated GROUP BY 1
"""


def daily_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings per UTC day of rating time: count, active users, mean."""
    usable = RatingData(spark, data_dir).usable()
    return usable.groupBy(utc_day("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"))


DAILY_RATING_VOLUME_SQL = "WITH " + USABLE_CTE + """
SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM usable GROUP BY 1
"""


def enriched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings with title, genres (null for a missing film), release
    year and the display text of the user-genre cell."""
    return RatingData(spark, data_dir).enriched()


ENRICHED_RATINGS_SQL = "WITH " + USABLE_CTE + """
SELECT rating_id, user_id, item_id, rating, rated_at, title, genres,
       CAST(NULLIF(regexp_extract(title, '\\(([0-9]{4})\\)[ ]*$', 1), '') AS INTEGER) AS release_year,
       CAST(user_id AS VARCHAR) || ' ' || coalesce(genres, 'NA') AS cell_key
FROM rated
"""
