"""Near-duplicate documents: an n-gram Jaccard join along chosen paths.

A document is the set of its five-word shingles.  Documents with equal sets are
one class and are represented by the smallest id.  A class keeps 64 *tokens*,
the smallest shingles under 64 hash functions; two sets share a token with a
probability equal to their Jaccard similarity.

The join splits the classes recursively: each node of a tree picks two of the 64
positions (further down one), by its own path, and its classes move on to the
children named by their tokens there.  Pairs of similar sets are likely to stay
together on some path, others soon part.  Buckets that have become small are
compared by brute force, larger ones split again, and several trees (``runs``)
lift the recall of pairs at the threshold above 99%.  What has stayed together
down to the last level counts as one group of candidates.

Candidates are then compared exactly, on all their shingles, group by group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common import groups, stored
from halfstar.llm.links import components, links_within
from halfstar.session import send_code

TOKENS = 64
FIRST_LEVELS, LEVELS = 2, 4
SMALL = 128
_HASH_BITS = 44  # of a shingle; the other 20 bits of a sort key number the text
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _MIX
    return x ^ (x >> np.uint64(29))


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts laid end to end, and each text's first word."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    lower = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    inside = (lower >= 128) | ((lower >= 97) & (lower <= 122)) | ((lower >= 48) & (lower <= 57))
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(data) + 1, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    inverse = np.full(len(data) + 1, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((lower + np.uint64(1)) * powers[:-1], dtype=np.uint64)])
    hashes = _mixed((sums[ends] - sums[starts]) * np.cumprod(inverse)[starts])
    return hashes, np.searchsorted(starts, np.cumsum([0, *(len(r) + 1 for r in raw)]))


def shingle_sets(texts: list[str], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's begin.

    Shingles are ``width`` consecutive words (ASCII letters and digits in lower
    case, and anything beyond ASCII).  A shorter text is one shingle; a text
    without words has none.
    """
    words, first = _word_hashes(texts)
    counts = np.diff(first)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(words))
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + np.where(left > k, padded[k:k + len(words)], np.uint64(0))
    whole = (left >= width) | (left == np.repeat(counts, counts))
    bits = np.uint64(_HASH_BITS)
    keys = np.sort((text[whole] << bits) | (_mixed(total[whole]) >> np.uint64(64 - _HASH_BITS)))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    return keys & np.uint64((1 << _HASH_BITS) - 1), np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << bits)


def _signatures(text: Column, width: int) -> Column:
    """Size, a 128-bit hash of the whole set, and the tokens of each text."""
    @F.arrow_udf("struct<size:int,set1:long,set2:long,tokens:array<int>>")
    def signed(column: pa.Array) -> pa.Array:
        factors = np.random.default_rng(3).integers(1, 1 << 63, TOKENS, np.uint64) | np.uint64(1)
        parts = []
        for group in groups([t or "" for t in column.to_pylist()]):
            shingles, first = shingle_sets(group, width)
            sizes = np.diff(first)
            filled, starts = sizes > 0, first[:-1][sizes > 0]
            mixed = _mixed(shingles + np.uint64(1))
            sums = np.zeros((2, len(group)), np.uint64)
            tokens = np.zeros((len(group), TOKENS), np.int32)
            if len(starts):
                sums[0, filled] = np.add.reduceat(mixed, starts)
                sums[1, filled] = np.add.reduceat(_mixed(mixed), starts)
                for k, factor in enumerate(factors):
                    tokens[filled, k] = (np.minimum.reduceat(mixed * factor, starts) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            parts.append((sizes.astype(np.int32), sums.view(np.int64), tokens))
        if not parts:
            parts = [(np.empty(0, np.int32), np.empty((2, 0), np.int64), np.empty((0, TOKENS), np.int32))]
        sizes, sums, tokens = (np.concatenate(p, axis=a) for p, a in zip(zip(*parts), (0, 1, 0)))
        bounds = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * TOKENS)
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(sums[0]), pa.array(sums[1]),
             pa.ListArray.from_arrays(bounds, pa.array(tokens.ravel()))], ["size", "set1", "set2", "tokens"])

    return signed(text)


def _children(path: Column, tokens: Column, branches: int) -> Column:
    """The paths that a set follows from ``path``: positions picked by the path
    alone, each with the set's token there."""
    def child(branch: int) -> Column:
        position = F.pmod(F.xxhash64(path, F.lit(branch)), F.lit(TOKENS)).cast("int")
        return F.xxhash64(path, position, F.get(tokens, position))

    return F.array(*[child(b) for b in range(branches)])


def _candidates(classes: DataFrame, runs: int, threshold: float) -> DataFrame:
    """Edges between classes that are probably similar."""
    def alike(contents: list[bytes]) -> np.ndarray:
        tokens = np.frombuffer(b"".join(contents), np.int32).reshape(len(contents), TOKENS)
        agree = np.zeros((len(tokens), len(tokens)), np.int16)
        for column in tokens.T:
            agree += column[:, None] == column[None, :]
        return agree >= (threshold - 0.2) * TOKENS  # four standard deviations below

    paths = classes.select("id", "tokens", F.explode(F.array(*[F.lit(r).cast("long") for r in range(runs)])).alias("path"))
    for _ in range(FIRST_LEVELS):
        paths = paths.select("id", "tokens", F.explode(_children(F.col("path"), F.col("tokens"), 2)).alias("path"))
    edges = None
    for level in range(FIRST_LEVELS, LEVELS + 1):
        sizes = paths.groupBy("path").agg(F.count("*").alias("rows"), F.min("id").alias("least")).where(F.col("rows") > 1)
        paths = stored(paths.join(sizes, "path"), "shingle-paths")
        small = F.col("rows") <= SMALL
        binary = F.unhex(F.array_join(F.transform("tokens", lambda t: F.lpad(F.hex(t.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))
        found = links_within(paths.where(small).select(
            F.col("path").alias("group"), "id", F.lit(1).cast("long").alias("copies"), binary.alias("content")), alike) \
            .select(F.col("id").alias("a"), F.col("nearest").alias("b"))
        edges = found if edges is None else edges.unionByName(found)
        large = paths.where(~small)
        if large.isEmpty():
            break
        if level == LEVELS:
            edges = edges.unionByName(large.select(F.col("id").alias("a"), F.col("least").alias("b")))
        else:
            paths = large.select("id", "tokens", F.explode(_children(F.col("path"), F.col("tokens"), 1)).alias("path"))
    return edges


def _exact(threshold: float):
    """Which sets of shingles have a Jaccard similarity of ``threshold`` or more."""
    def similar(contents: list[bytes]) -> np.ndarray:
        sizes = np.array([len(c) // 8 for c in contents])
        shingles = np.frombuffer(b"".join(contents), np.int64)
        owner = np.repeat(np.arange(len(contents)), sizes)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        new = np.diff(shingles, prepend=shingles[:1] - 1) != 0
        column = np.cumsum(new) - 1
        shared = np.bincount(column)[column] > 1  # a shingle of one set adds to no intersection
        owner, column = owner[shared], (np.cumsum(new & shared) - 1)[shared]
        common = np.zeros((len(contents), len(contents)), np.float32)
        width = 8192
        cuts = np.searchsorted(column, np.arange(0, column[-1] + width + 1, width)) if len(column) else [0]
        for start, end in zip(cuts, cuts[1:]):
            held = np.zeros((len(contents), width), np.float32)
            held[owner[start:end], column[start:end] % width] = 1
            common += held @ held.T
        # The counts are whole; the bound is in double precision, so that a pair right at the threshold passes.
        return common >= (threshold * (sizes[:, None] + sizes[None, :]) - 1e-6) / (1 + threshold)

    return similar


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5, runs: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's near-duplicate class and its number of links.

    Returns one row per id: ``id``, ``class_id`` (the smallest id reachable over
    links, its own if it has none) and ``n_links`` (other documents whose
    shingles have a Jaccard similarity of ``threshold`` or more).  Documents
    without a word link with nothing; rows with a null id are left out; rows
    that repeat an id count once.
    """
    send_code(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.select("id", _signatures(F.col("text"), width).alias("s")).select("id", "s.*"), "shingle-signatures")
    members = signed.where(F.col("size") > 0).select("id", "set1", "set2").distinct()
    classes = stored(
        members.groupBy("set1", "set2").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "shingle-classes")
    reps = signed.join(classes.select(F.col("rep").alias("id")), "id", "left_semi").dropDuplicates(["id"]).select("id", "tokens")
    grouped = stored(components(_candidates(reps, runs, threshold)), "shingle-candidates")

    @F.arrow_udf("binary")
    def shingles(column: pa.Array) -> pa.Array:
        rows = []
        for group in groups([t or "" for t in column.to_pylist()]):
            keys, first = shingle_sets(group, width)
            rows += [keys[a:b].tobytes() for a, b in zip(first, first[1:])]
        return pa.array(rows, pa.binary())

    contents = texts.join(grouped, "id").dropDuplicates(["id"]) \
        .join(classes.select(F.col("rep").alias("id"), "copies"), "id") \
        .select(F.col("component").alias("group"), "id", "copies", shingles(F.col("text")).alias("content"))
    linked = stored(links_within(stored(contents, "shingle-sets"), _exact(threshold)), "shingle-links")
    joined = components(linked.select(F.col("id").alias("a"), F.col("nearest").alias("b")))
    by_class = classes.join(linked.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links")), "rep", "left") \
        .join(joined.withColumnRenamed("id", "rep"), "rep", "left") \
        .select("set1", "set2", F.coalesce("component", "rep").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("id", "size", "set1", "set2").dropDuplicates(["id"]).join(by_class, ["set1", "set2"], "left") \
        .select("id", F.when(F.col("size") > 0, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
                F.when(F.col("size") > 0, F.col("n_links")).otherwise(0).alias("n_links"))
