"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar import session

# Python steps work through a batch in groups of about so many characters.
GROUP_CHARS = 2_000_000


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a new folder of the shared work area and read it back.

    This cuts the lineage: a lost executor later costs a re-read, not a re-run.
    """
    return session.stored(df, f"llm-{name}")


def hashed_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` distinct rows of ``rows``, the first by a hash.

    Repeated rows count once, so a row that fills a third of the table can't
    crowd out others.  A bound on the hash, taken from the row count, leaves
    little more than ``max_rows`` for the one task that cuts off the rest.
    """
    order = F.xxhash64(*rows.columns)
    rows = rows.distinct()
    share = (2 * max_rows + 100) / max(1, rows.count())
    if share < 1:
        rows = rows.where(order < int((2 * share - 1) * 2 ** 63))
    return rows.orderBy(order, *rows.columns).limit(max_rows)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body (which may hold further lambdas) refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def groups(texts: Iterable[str], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``chars`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group
