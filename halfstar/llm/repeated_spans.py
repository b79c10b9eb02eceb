"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts
anywhere else.  Sorting all suffixes of a corpus would move every byte dozens of
times, so only suffixes at *sampled* positions are sorted: every ``length``-byte
string picks, among the starts in its first half, the one whose next bytes hash
lowest.  Equal strings pick the same place, about one position in a hundred is
picked, and half a string always follows it.

The sampled suffixes are range-partitioned by the hash of the bytes that lead
them (Spark samples the splitters), sorted, and neighbours with equal leading
bytes are compared over all strings that could have picked them.  Equal leading
bytes never straddle a partition border.  Suffixes whose whole surroundings are
equal are counted, not compared, so a passage found in a third of all documents
is one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common import groups, stored
from halfstar.llm.links import whole_groups
from halfstar.session import send_code

GRAM = 16                # bytes hashed to rank positions
LARGE_GROUP = 50_000     # suffixes with equal leading bytes that one task compares
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_BITS = 34               # of a byte's position within a group of texts


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _MIX
    return x ^ (x >> np.uint64(29))


class _Hashes:
    """Hashes of any stretch of ``data``, from running sums."""

    def __init__(self, data: np.ndarray):
        def powers(base: int) -> np.ndarray:
            row = np.full(len(data) + 1, base, np.uint64)
            row[0] = 1
            return np.cumprod(row)

        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers(_BASE)[:-1], dtype=np.uint64)])
        self.back = powers(pow(_BASE, -1, 1 << 64))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def sampled_suffixes(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text number, position, leading hash and surroundings hash of each sampled suffix."""
    half = length // 2
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    if len(data) < length:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.int64),) * 2
    hashes = _Hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    low = np.uint64((1 << _BITS) - 1)
    ranked = (hashes.of(at, at + GRAM) & ~low) | at.astype(np.uint64)
    picked = (_lowest(ranked, half + 1) & low).astype(np.int64)[:len(data) - length + 1]
    starts = np.arange(len(picked))
    text = np.repeat(np.arange(len(texts)), sizes)[:len(picked)]
    picked = np.unique(picked[starts + length <= ends[text]])
    text = np.searchsorted(ends, picked, side="right")
    first, last = (ends - sizes)[text], ends[text]
    left, right = np.maximum(first, picked - half), np.minimum(last, picked + length)
    around = hashes.of(left, right) ^ _mixed((picked - left).astype(np.uint64) * np.uint64(length + 1) + (right - picked).astype(np.uint64))
    return text, picked - first, hashes.of(picked, picked + half).view(np.int64), around.view(np.int64)


def string_hashes(left: np.ndarray, contexts: list[bytes], length: int) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes around sampled suffixes: one row
    per suffix, one column per distance from string start to suffix, 0 for none."""
    half = length // 2
    hashes = _Hashes(np.frombuffer(b"".join(contexts), np.uint8))
    sizes = np.array([len(c) for c in contexts], np.int64)
    base = np.cumsum(sizes) - sizes
    start = (base + left)[:, None] - np.arange(half + 1)
    exists = (start >= base[:, None]) & (start + length <= (base + sizes)[:, None])
    start = np.where(exists, start, 0)
    return np.where(exists, hashes.of(start, np.where(exists, start + length, 0)) | np.uint64(1), np.uint64(0))


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of suffixes (sorted by leading hash) that share a string with another."""
    for table, borders in whole_groups(batches, ["lead"]):
        rows = np.repeat(np.arange(len(borders) - 1, dtype=np.uint64), np.diff(borders))
        docs, at, left = (table[c].to_numpy() for c in ("doc", "at", "before"))
        contexts = table["around_bytes"].to_pylist()
        step = 4000
        cuts, start = [0], 0
        for border in borders[1:]:  # whole groups, some thousand suffixes at a time
            if border - start >= step or border == borders[-1]:
                cuts.append(int(border))
                start = border
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            hashes = string_hashes(left[a:b], contexts[a:b], length)
            place = np.arange(hashes.shape[1], dtype=np.uint64)
            keyed = _mixed(hashes ^ _mixed(rows[a:b, None] * np.uint64(1 << 20) + place + np.uint64(1)))
            keyed = np.where(hashes > 0, keyed, np.uint64(0)).ravel()
            order = np.argsort(keyed, kind="stable")
            same = keyed[order][1:] == keyed[order][:-1]
            shared = np.zeros(len(keyed), bool)
            shared[order[1:][same]] = shared[order[:-1][same]] = True
            shared = shared.reshape(hashes.shape) & (hashes > 0)
            found = np.flatnonzero(shared.any(1))
            nearest = shared[found].argmax(1)
            farthest = shared.shape[1] - 1 - shared[found][:, ::-1].argmax(1)
            yield pa.record_batch([pa.array(docs[a:b][found]), pa.array((at[a:b][found] - farthest).astype(np.int64)),
                                   pa.array((at[a:b][found] - nearest + length).astype(np.int64))], names=["doc", "start", "end"])


def repeated_spans(docs: DataFrame, length: int = 400, large_group: int = LARGE_GROUP) -> DataFrame:
    """Stretches of ``docs`` (``doc`` long, ``body`` binary) made of repeated strings.

    Returns ``doc``, ``start`` and ``end`` in bytes; stretches may overlap and may
    reach beyond the ends of a document.
    """
    send_code(docs.sparkSession)
    half = length // 2

    def sample(batches):
        for batch in batches:
            ids, done = batch["doc"].to_numpy(), 0
            for group in groups(batch["body"].to_pylist()):
                text, at, lead, around = sampled_suffixes(group, length)
                yield pa.record_batch([pa.array(ids[done + text]), pa.array(at), pa.array(lead), pa.array(around)],
                                      names=["doc", "at", "lead", "around"])
                done += len(group)

    suffixes = stored(docs.mapInArrow(sample, "doc long, at long, lead long, around long"), "suffixes")
    leads = suffixes.groupBy("lead").agg(F.count("*").alias("n"), (F.min("around") < F.max("around")).alias("differ")) \
        .where(F.col("n") > 1)
    shared = stored(suffixes.join(leads.drop("n"), "lead"), "shared-suffixes")
    counts = shared.groupBy("lead", "around").agg(F.count("*").alias("n"), F.min("doc").alias("first_doc"))
    marked = stored(shared.join(counts, ["lead", "around"]), "counted-suffixes")
    whole = marked.where(F.col("n") > 1).select("doc", (F.col("at") - half).alias("start"), (F.col("at") + length).alias("end"))

    # Surroundings found once are compared with one example of all others.
    open_cases = marked.where("differ AND (n = 1 OR doc = first_doc)")
    body, first = F.col("body"), F.greatest(F.col("at") - half, F.lit(0))
    wanted = open_cases.groupBy("doc").agg(F.collect_list(F.struct("at", "lead")).alias("cases"))
    contexts = docs.join(wanted, "doc").select("doc", "body", F.inline("cases")) \
        .select("doc", "at", "lead", (F.col("at") - first).alias("before"),
                F.substring(body, (first + 1).cast("int"), (F.col("at") - first + length).cast("int")).alias("around_bytes"))
    contexts = stored(contexts, "suffix-surroundings")
    sizes = contexts.groupBy("lead").agg(F.count("*").alias("n")).where(F.col("n") > large_group).select("lead")
    partial = contexts.join(sizes, "lead", "left_anti").repartitionByRange("lead").sortWithinPartitions("lead") \
        .mapInArrow(lambda batches: _compared(batches, length), "doc long, start long, end long")

    # More suffixes than one task should hold: the same comparison as an aggregate.
    @F.arrow_udf("array<long>")
    def strings(before: pa.Array, around: pa.Array) -> pa.Array:
        rows = string_hashes(before.to_numpy(), around.to_pylist(), length) if len(before) else np.empty((0, half + 1), np.uint64)
        return pa.array(list(rows.view(np.int64)), pa.list_(pa.int64()))

    large = contexts.join(sizes, "lead", "left_semi") \
        .select("doc", "at", "lead", F.posexplode(strings("before", "around_bytes")).alias("back", "string")) \
        .where(F.col("string") != 0)
    twice = large.groupBy("lead", "back", "string").agg(F.count("*").alias("n")).where(F.col("n") > 1).drop("n")
    spread = large.join(twice, ["lead", "back", "string"], "left_semi").groupBy("doc", "at") \
        .agg(F.min("back").alias("near"), F.max("back").alias("far")) \
        .select("doc", (F.col("at") - F.col("far")).alias("start"), (F.col("at") - F.col("near") + length).alias("end"))
    return whole.unionByName(partial).unionByName(spread)


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the strings of ``length`` bytes that repeat.

    Returns one row per input row: its id, ``n_bytes``, ``kept`` (the remaining
    bytes, which may cut a character), ``n_removed`` and ``n_spans`` (stretches
    removed).  All copies of a repeated string go.  Null texts are empty; rows
    with a null id are neither compared nor cut; rows that repeat an id should
    be equal, and so repeat each other.
    """
    bodies = docs.select(F.col(id_col).alias("doc"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("body"))
    found = repeated_spans(bodies.where(F.col("doc").isNotNull() & (F.octet_length("body") >= length)), length)
    spans = found.distinct().groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    @F.arrow_udf("struct<kept:binary,n_spans:long>")
    def cut(bodies: pa.Array, spans: pa.Array) -> pa.Array:
        kept, counts = [], []
        for body, ranges in zip(bodies.to_pylist(), spans.to_pylist()):
            parts, count, done = [], 0, -1
            for span in ranges or []:
                start, end = max(0, span["start"]), min(len(body), span["end"])
                if start > done:
                    parts.append(body[max(done, 0):start])
                    count += 1
                done = max(done, end)
            kept.append(b"".join([*parts, body[max(done, 0):]]))
            counts.append(count)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(counts, pa.int64())], ["kept", "n_spans"])

    return bodies.join(spans, "doc", "left").select("doc", F.octet_length("body").cast("long").alias("n_bytes"), cut("body", "spans").alias("c")) \
        .select(F.col("doc").alias(id_col), "n_bytes", F.col("c.kept").alias("kept"),
                (F.col("n_bytes") - F.octet_length("c.kept")).alias("n_removed"), "c.n_spans")
