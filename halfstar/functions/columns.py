"""Column expressions shared by the jobs.

Everything here is built from ``pyspark.sql.functions`` so it stays JVM-side:
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The half-star scale: 0.5, 1.0, ..., 5.0.  Only these values are usable ratings.
HALF_STARS = [k / 2 for k in range(1, 11)]

# Release year: four ASCII digits in a final parenthesised group, blanks allowed after it.
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)[ ]*\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_half_star(c: str | Column) -> Column:
    """True when the value is on the half-star scale, false otherwise (null and
    NaN included, so its negation selects the unusable rows).  Written as two
    plain predicates so that both reach the Parquet scan as pushed filters."""
    return col(c).isNotNull() & col(c).isin(HALF_STARS)


def release_year(title: str | Column) -> Column:
    """The year of a final ``(dddd)`` group of a title, else null."""
    year = F.regexp_extract(col(title), RELEASE_YEAR_PATTERN, 1)
    return F.when(year != "", year.cast("int"))


def cell_key(user_id: str | Column, genres: str | Column) -> Column:
    """Display text of a user-genre cell: the user id, a space, the genres or ``NA``."""
    return F.concat(col(user_id).cast("string"), F.lit(" "),
                    F.coalesce(col(genres), F.lit("NA")))


def draw_hash(seed: int, key: str | Column) -> Column:
    """Lowercase hex MD5 of ``'<seed>:<key>'``: the repeatable draw order of a row."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))


def rmse(actual: str | Column, predicted: str | Column) -> Column:
    """Root mean squared error as an aggregate.

    Null when any pair has a null, never an RMSE over the remaining rows.
    """
    err = col(actual) - col(predicted)
    return F.when(F.count(F.lit(1)) == F.count(err), F.sqrt(F.avg(err * err)))


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 UTC as a double, the fraction kept."""
    return F.unix_micros(col(ts)) / F.lit(1_000_000.0)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
