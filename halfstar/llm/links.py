"""Links and connected groups of similar rows, without listing all pairs.

Rows that may be similar come in as groups.  A group is compared in square tiles
of bounded size, and each tile reports one line per row: how many rows it links
to and the smallest row it is connected with.  A group of thousands of near
copies so costs many comparisons but never a row per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common import stored
from halfstar.session import send_code

TILE_ROWS = 256


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (``a``, ``b``): for every id that has an
    edge, ``id`` and ``component``, the smallest id it can reach.

    Alternates two steps until nothing changes: every id passes its smallest
    neighbour on to its larger neighbours, then to its smaller ones.  Each step
    is a join and an aggregate, whatever the size of a component.
    """
    edges = stored(edges.where(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")) \
            .select("a", F.least("a", "least").alias("least"))
        large = both.join(smallest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.where(F.col("a") != F.col("b")).distinct(), "edges")
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .unionByName(smallest.select("a", F.col("least").alias("b")))
        edges = stored(small.where(F.col("a") != F.col("b")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")) \
        .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row it is connected with."""
    reach = linked | np.eye(len(linked), dtype=bool)
    first = reach.argmax(1)
    while True:
        nearest = np.where(reach, first, len(first)).min(1)
        if (nearest == first).all():
            return first
        first = nearest


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches cut where ``keys`` change (rows come sorted by them), with the borders
    of the groups."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        values = np.column_stack([table[k].to_numpy() for k in keys])
        borders = np.concatenate([[0], np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1])
        held = table.slice(borders[-1])
        if len(borders) > 1:
            yield table.slice(0, borders[-1]), borders
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows])


def links_within(members: DataFrame, similar: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Compare all rows of each group with each other.

    ``members`` has ``group`` (long), ``id`` (long), ``copies`` (how many rows
    ``id`` stands for) and ``content`` (binary).  ``similar`` takes contents and
    returns the square matrix of which are linked.  Returns, for each tile and
    row that has links there, ``id``, ``links`` (copies it links to) and
    ``nearest``, the smallest id it is connected with.
    """
    send_code(members.sparkSession)
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks")) \
        .where(F.col("blocks") > 0)
    tiled = members.join(sizes, "group") \
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "id", "copies", "content")
    keys = ["group", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_groups(batches, keys):
            ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
            low, high, content = table["low"].to_numpy(), table["high"].to_numpy(), table["content"].to_pylist()
            found = []
            for start, end in zip(borders, borders[1:]):
                if end - start < 2:
                    continue
                linked = similar(content[start:end])
                np.fill_diagonal(linked, False)
                if low[start] != high[start]:  # pairs within a block belong to the block's own tile
                    linked &= block[start:end, None] != block[None, start:end]
                rows = np.flatnonzero(linked.any(1))
                if len(rows):
                    linked = linked[np.ix_(rows, rows)]
                    own, rows = ids[start:end][rows], rows + start
                    order = np.argsort(own, kind="stable")
                    nearest = np.empty(len(own), np.int64)
                    nearest[order] = own[order][_connected(linked[np.ix_(order, order)])]
                    found.append((own, linked @ copies[rows], nearest))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)],
                                      names=["id", "links", "nearest"])

    return tiled.repartition(*keys).sortWithinPartitions(*keys) \
        .mapInArrow(compare, "id long, links long, nearest long")
