"""Cleaning of delivered rating events.

A delivered rating may be a re-delivered copy (same ``rating_id``, same
values), may carry no value or a value off the half-star scale.  Model jobs
read only *usable* ratings: on the half-star scale, once per ``rating_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar import session
from halfstar.functions.columns import is_half_star, release_year, cell_key
from halfstar.operators.numbering import numbered
from halfstar.session import LOOKUP_ROWS, lookup, stored

RATING_COLUMNS = ["rating_id", "user_id", "item_id", "rating", "rated_at", "received_at"]


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings on the half-star scale, one row per ``rating_id``.

    Copies of an event are equal, so any copy may be kept.  Few events have
    copies: the ids alone are shuffled to find those, and whole rows only where
    an id repeats (or is null), unless very many do.
    """
    usable = ratings.where(is_half_star("rating"))
    repeated = stored(usable.groupBy("rating_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                      .select("rating_id", F.lit(True).alias("_repeated")), "repeated_ratings")
    if repeated.count() > LOOKUP_ROWS:
        return usable.dropDuplicates(["rating_id"])
    marked = usable.join(F.broadcast(repeated), "rating_id", "left")
    several = F.col("rating_id").isNull() | F.col("_repeated").isNotNull()
    return marked.where(~several).unionByName(marked.where(several).dropDuplicates(["rating_id"])).select(*ratings.columns)


def with_genres(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``rows`` with the ``genres`` of their film in ``catalogue``, a written table; null
    for a film that it lacks.

    Genre strings are long and few.  In a catalogue too large to be sent whole with
    its texts, a number stands for each, so that rows need no shuffle by film.
    """
    films = catalogue.select("item_id", "genres")
    if films.count() <= session.TEXT_LOOKUP_ROWS:
        return rows.join(F.broadcast(films), "item_id", "left")
    names = stored(numbered(films.select("genres").where("genres IS NOT NULL").distinct(), "_number", ["genres"]), "genre_names")
    films = stored(films.join(lookup(names), "genres", "left").select("item_id", "_number"), "film_genres")
    return rows.join(lookup(films), "item_id", "left").join(lookup(names), "_number", "left").drop("_number")


def unusable_reason() -> F.Column:
    return (F.when(F.col("rating").isNull(), F.lit("null_rating"))
            .when(~is_half_star("rating"), F.lit("off_scale")))


def quarantined_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is missing or off the half-star scale, with a reason,
    one per ``rating_id``."""
    return (ratings.where(~is_half_star("rating"))
            .dropDuplicates(["rating_id"])
            .select("rating_id", "user_id", "item_id", "rating", "rated_at",
                    unusable_reason().alias("reason")))


def duplicate_deliveries(ratings: DataFrame) -> DataFrame:
    """One row per ``rating_id`` delivered more than once, with whether all
    copies are equal in every column (nulls equal to nulls).

    A column agrees across the copies when it is null in all of them, or set
    in all of them with equal minimum and maximum; this is one partial
    aggregate, with no distinct step.
    """
    n = F.count(F.lit(1))
    agrees = [(F.count(c) == 0) | ((F.count(c) == n) & (F.min(c) == F.max(c)))
              for c in RATING_COLUMNS if c != "rating_id"]
    same = agrees[0]
    for a in agrees[1:]:
        same = same & a
    return (ratings.groupBy("rating_id")
            .agg(n.alias("copies"), same.alias("identical"))
            .where(F.col("copies") > 1))


def enrich(usable: DataFrame, titles: DataFrame) -> DataFrame:
    """Usable ratings with their film's title and genres, the release year and
    the display text of the user-genre cell.

    A left join keeps ratings of films missing from the catalogue; their
    title and genres are null.  The catalogue holds one row per film, so the
    join never multiplies rows; unless it is very large, no rating is shuffled.
    """
    cat = lookup(titles.select("item_id", "title", "genres"))
    return (usable.join(cat, "item_id", "left")
            .select("rating_id", "user_id", "item_id", "rating", "rated_at",
                    "title", "genres",
                    release_year("title").alias("release_year"),
                    cell_key("user_id", "genres").alias("cell_key")))
