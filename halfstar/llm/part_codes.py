"""Compression of vectors to one byte a part, by codebooks learned from them.

Vectors are cut into equal parts, and each part is coded as the number of the
nearest entry in the codebook of its place.  All arithmetic is on integers, so
results don't depend on the order or the partitioning of the rows.

The nearest entry is found by an equal-average search.  For a part and an entry
whose components sum to ``s`` and ``t``, the squared distance is at least
``(s - t)**2 / width``.  Entries are sorted by their sums; the search starts at the
part's own sum and goes outward on both sides until this bound exceeds the best
distance so far.  It runs for all parts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.session import send_code

# Python steps work through a batch in pieces of about so many components.
PIECE = 1_000_000
# Larger components would overflow 64-bit distances; vectors that hold one are left out.
LARGEST = 2.0 ** 19


def nearest(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``parts`` (rows, places, width) the nearest entry of ``books`` (places,
    entries, width) and its squared distance; the first entry wins a tie."""
    rows, places, width = parts.shape
    order = np.argsort(books.sum(2), axis=1, kind="stable")
    entries = np.take_along_axis(books, order[:, :, None], 1)
    sums, own = entries.sum(2), parts.sum(2)
    start = np.stack([np.searchsorted(sums[p], own[:, p]) for p in range(places)], 1).ravel()
    flat, own, place = parts.reshape(-1, width), own.ravel(), np.tile(np.arange(places), rows)
    best = np.full(len(flat), np.iinfo(np.int64).max)
    chosen = np.zeros(len(flat), np.int64)
    sides = [(start, 1, np.arange(len(flat))), (start - 1, -1, np.arange(len(flat)))]
    while sides:
        going = []
        for at, step, left in sides:
            # Parts that reach the end of the codebook or the bound are done on this side.
            inside = (at >= 0) & (at < books.shape[1])
            at, left = at[inside], left[inside]
            where = place[left]
            near = (sums[where, at] - own[left]) ** 2 // width <= best[left]
            at, left, where = at[near], left[near], where[near]
            distance = ((flat[left] - entries[where, at]) ** 2).sum(1)
            entry = order[where, at]
            better = (distance < best[left]) | ((distance == best[left]) & (entry < chosen[left]))
            best[left[better]], chosen[left[better]] = distance[better], entry[better]
            if len(left):
                going.append((at + step, step, left))
        sides = going
    return chosen.reshape(rows, places), best.reshape(rows, places)


@dataclass
class Codebooks:
    """One codebook for each part of a vector: ``entries`` (parts, entries, width).

    Each component ``x`` of a vector of ``length`` components counts as the
    integer ``floor(scale * x)``.  Vectors without a code are those that are null,
    of another length, or hold null, non-finite or huge (``LARGEST`` and more)
    components.
    """

    entries: np.ndarray
    length: int
    scale: int

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """Integer parts of ``vectors``: (rows, parts, width).  The last ones are
        filled up with zeros if the length can't be divided."""
        count, _, width = self.entries.shape
        whole = np.zeros((len(vectors), count * width), np.int64)
        whole[:, :self.length] = np.floor(vectors * self.scale)
        return whole.reshape(len(vectors), count, width)

    def read(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The rows of a batch that have a code, and their parts, piece by piece."""
        fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), self.length), False)
        at = np.flatnonzero(fits.to_numpy(zero_copy_only=False)) if self.length else np.empty(0, np.int64)
        step = max(1, PIECE // max(1, self.length))
        for i in range(0, len(at), step):
            rows = at[i:i + step]
            values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            values = values.reshape(len(rows), self.length)
            good = (np.abs(values) < LARGEST).all(1)  # false for NaN, which null components become
            yield rows[good], self.parts(values[good])

    def encode(self, vector: Column) -> Column:
        """A struct of ``code``, one byte a part, and ``error``, the squared distance
        (in scaled integers) to what the code stands for; null without a code."""
        @F.arrow_udf("struct<code:binary,error:long>")
        def coded(vectors: pa.Array) -> pa.Array:
            codes, errors = np.full(len(vectors), None), np.zeros(len(vectors), np.int64)
            for rows, parts in self.read(vectors):
                chosen, distance = nearest(parts, self.entries)
                codes[rows] = [row.tobytes() for row in chosen.astype(np.uint8)]
                errors[rows] = distance.sum(1)
            missing = pa.array(np.equal(codes, None))
            return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(errors)], ["code", "error"], mask=missing)

        return coded(vector)

    def decode(self, code: Column) -> Column:
        """The vector that a code stands for; null for null."""
        @F.arrow_udf("array<double>")
        def decoded(codes: pa.Array) -> pa.Array:
            places = np.arange(len(self.entries))
            return pa.array([None if c is None else (self.entries[places, list(c)].ravel()[:self.length] / self.scale).tolist()
                             for c in codes.to_pylist()], pa.list_(pa.float64()))

        return decoded(code)

    def improved(self, vectors: DataFrame) -> Codebooks:
        """The codebooks with every entry moved to the mean, rounded down, of the
        parts nearest to it; entries that no part is nearest to stay.

        A task returns one sum for each component of the codebooks, however many
        vectors it reads, and so does the whole table.
        """
        places, entries, width = self.entries.shape

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((places * entries, width + 1), np.int64)
            for batch in batches:
                for _, parts in self.read(batch.column(0)):
                    chosen, _ = nearest(parts, self.entries)
                    cell = (chosen + np.arange(places) * entries).ravel()
                    total[:, width] += np.bincount(cell, minlength=len(total))
                    for i in range(width):
                        total[:, i] += np.bincount(cell, parts[:, :, i].ravel(), len(total)).astype(np.int64)
            at = np.flatnonzero(np.repeat(total[:, width] > 0, width + 1))
            yield pa.record_batch([pa.array(at), pa.array(total.ravel()[at])], names=["cell", "total"])

        found = vectors.mapInArrow(sums, "cell long, total long") \
            .groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        total = np.zeros(places * entries * (width + 1), object)  # sums of whole tables can exceed 64 bits
        total[[r.cell for r in found]] = [int(r.total) for r in found]
        total = total.reshape(places, entries, width + 1)
        used = total[:, :, width] > 0
        moved = self.entries.copy()
        moved[used] = total[used][:, :width] // total[used][:, width:]
        return replace(self, entries=moved)


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> Codebooks:
    """Codebooks learned from all rows of ``vectors``.

    They start as the parts of the vectors with the ``entries`` smallest ids and
    are improved in ``rounds`` passes over the table.  The first of these vectors
    fixes the length.  Of rows with one id the smallest vector starts an entry; a
    null id starts none.  A table without vectors gives codebooks without entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code is one byte: 1 to 256 entries")
    send_code(vectors.sparkSession)
    size = F.lit(LARGEST)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = rows.where((F.size("vector") > 0) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < size, F.lit(False))))
    known = usable.where(F.col("id").isNotNull())
    first = [r.id for r in known.select("id").distinct().orderBy("id").limit(entries).collect()]
    starts = known.where(F.col("id").isin(first)).groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").collect()
    length = len(starts[0].vector) if starts else 0
    starts = [r.vector for r in starts if len(r.vector) == length]
    books = Codebooks(np.zeros((parts, len(starts), -(-length // parts)), np.int64), length, scale)
    books.entries = books.parts(np.array(starts, np.float64).reshape(len(starts), length)).transpose(1, 0, 2).copy()
    for _ in range(rounds if starts else 0):
        books = books.improved(rows.select("vector"))
    return books
