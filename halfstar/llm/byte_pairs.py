"""Byte-level byte-pair encoding of whole texts, and decoding of the ids.

Texts are cut into pieces as the split pattern of the vocabulary would::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but without a regular expression.  Every code point gets a class; a class is a
function from the state of the splitter to its next state.  Such functions
compose associatively, and only a few dozen different ones arise, so a scan over
blocks of text finds the state before every character, and with it every
boundary, for all texts of a batch at once.  Pieces are then merged pair by
pair, lowest rank first, with a cache of pieces seen before.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import groups
from halfstar.session import send_code

# White space of the split pattern: the code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Classes of code points. A white-space character counts as the last of its run
# when something else follows it in the same text; an apostrophe as opening a
# contraction when one of the endings of the pattern follows it.
LETTER, NUMBER, OTHER, SPACE_INSIDE, LAST_BLANK, LAST_SPACE, SHORT_ENDING, LONG_ENDING = range(8)
FIRST = 8  # added to the class of a text's first character
# States: what the piece that holds the previous character may go on with.
ENDED, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, AFTER_BLANK, ONE_LEFT, TWO_LEFT = range(8)

BLOCK = 256
CACHED_PIECES = 200_000


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at a character of class ``kind``."""
    if kind >= FIRST:
        state, kind = ENDED, kind - FIRST
    if state in (ONE_LEFT, TWO_LEFT):
        return (ENDED if state == ONE_LEFT else ONE_LEFT), False
    if kind in (SHORT_ENDING, LONG_ENDING):
        if state not in (IN_OTHER, AFTER_BLANK):
            return (ONE_LEFT if kind == SHORT_ENDING else TWO_LEFT), True
        kind = OTHER
    if kind == LAST_BLANK:
        return AFTER_BLANK, True
    if kind == LAST_SPACE:
        return ENDED, True
    then = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SPACE_INSIDE: IN_SPACE}[kind]
    return then, state not in (then, AFTER_BLANK)


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the class functions: ``then[f, g]`` is the number of
    "f, then g", ``apply[f, state]`` its value, and ``starts[state, class]``."""
    base = [tuple(_step(s, k)[0] for s in range(8)) for k in range(2 * FIRST)]
    known = {f: i for i, f in enumerate(dict.fromkeys([tuple(range(8)), *base]))}
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in base:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(known)
                todo.append(h)
    then = np.array([[known[tuple(g[s] for s in f)] for g in known] for f in known], np.uint16)
    by_class = np.array([known[f] for f in base])
    starts = np.array([[_step(s, k)[1] for k in range(2 * FIRST)] for s in range(8)])
    return (then, by_class, np.array(list(known), np.uint8)), starts


@cache
def _classes() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for c in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(c))[0]
        if category in "LN":
            kinds[c] = LETTER if category == "L" else NUMBER
    kinds[WHITE_SPACE] = SPACE_INSIDE
    return kinds


def piece_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Positions in ``points`` (code points of texts laid end to end) at which a
    piece starts.  ``firsts`` are the positions of the texts' first characters."""
    if not len(points):
        return np.empty(0, np.int64)
    (then, by_class, apply), starts = _functions()
    kinds = _classes()[points]
    # Classes that depend on what follows in the same text.
    last = np.zeros(len(points) + 2, bool)
    last[firsts[1:] - 1] = last[len(points) - 1:] = True
    after = np.append(points, [0, 0])
    space = kinds == SPACE_INSIDE
    ends_run = space & ~last[:-2] & np.append(~space[1:], False)
    kinds[ends_run] = np.where(points[ends_run] == 0x20, LAST_BLANK, LAST_SPACE)
    quotes = np.flatnonzero((points == ord("'")) & ~last[:-2])
    one, two = after[quotes + 1], after[quotes + 2]
    kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_ENDING
    pair = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        pair |= (one == ord(a)) & (two == ord(b))
    kinds[quotes[pair & ~last[quotes + 1]]] = LONG_ENDING
    kinds[firsts] += FIRST
    # Scan each block by itself, then the blocks' functions by doubling.
    n = len(points)
    lanes = -(-n // BLOCK)
    grid = np.zeros(lanes * BLOCK, np.uint8)
    grid[:n] = kinds
    grid = np.ascontiguousarray(grid.reshape(lanes, BLOCK).T)
    before = np.zeros((BLOCK, lanes), np.uint16)
    now = np.zeros(lanes, np.uint16)
    step = then[:, by_class]
    for t in range(BLOCK):
        before[t] = now
        now = step[now, grid[t]]
    reach = 1
    while reach < lanes:
        now = np.concatenate([now[:reach], then[now[:-reach], now[reach:]]])
        reach *= 2
    entry = np.concatenate([[ENDED], apply[now[:-1], ENDED]])
    return np.flatnonzero(starts[apply[before, entry], grid].T.ravel()[:n])


class Vocabulary:
    """Ranks of byte sequences: a piece's bytes are merged lowest rank first."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.first_byte = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.known: dict[bytes, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """The ids of one piece."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        if len(piece) > 1000:
            return self._merge_long(piece)
        rank, none = self.ranks.get, len(self.lengths)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
        return tuple(self.ranks[p] for p in parts)

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same result with a queue of pairs, for pieces of any length."""
        n = len(piece)
        end, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        queue: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and end[i] < n and (r := self.ranks.get(piece[i:end[end[i]]])) is not None:
                heapq.heappush(queue, (r, i, end[end[i]]))

        for i in range(n - 1):
            offer(i)
        while queue:
            _, i, stop = heapq.heappop(queue)
            middle = end[i]
            if middle == 0 or middle >= n or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                previous[stop] = i
            offer(i)
            offer(previous[i])
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i:end[i]]])
            i = end[i]
        return tuple(ids)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` laid end to end, and how many each text has."""
        joined = "".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(sizes)
        starts = piece_starts(points, (ends - sizes)[sizes > 0])
        raw = joined.encode()
        at = starts
        if len(raw) > len(points):
            widths = np.add(points >= 0x80, 1, dtype=np.int8) + (points >= 0x800) + (points >= 0x10000)
            at = (np.cumsum(widths, dtype=np.int64) - widths)[starts]
        at = [*at.tolist(), len(raw)]
        known, found = self.known, []
        for a, b in zip(at, at[1:]):
            piece = raw[a:b]
            ids = known.get(piece)
            if ids is None:
                ids = self.merge(piece)
                if len(piece) <= 100:
                    if len(known) >= CACHED_PIECES:
                        known.clear()
                    known[piece] = ids
            found.append(ids)
        per_piece = np.fromiter(map(len, found), np.int64, len(found))
        upto = np.concatenate([[0], np.cumsum(per_piece)])
        text_ends = upto[np.searchsorted(starts, ends)]
        return np.fromiter(chain.from_iterable(found), np.int32, int(upto[-1])), np.diff(text_ends, prepend=0)

    def offsets(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The byte of its own text at which each id starts; text ``i`` has ``counts[i]`` ids."""
        lengths = self.lengths[ids]
        at = np.cumsum(lengths) - lengths
        filled = counts[counts > 0]
        return (at - np.repeat(at[np.cumsum(filled) - filled], filled)).astype(np.int32)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of ``ids``, and the position at which each id's bytes start."""
        lengths = self.lengths[ids]
        at = np.cumsum(lengths) - lengths
        return self.bytes[np.repeat(self.first_byte[ids] - at, lengths) + np.arange(lengths.sum())], at


class ByteBpe:
    """Column functions over one vocabulary.

    ``rank_file`` is a local path on the machine that plans the job (lines of a
    base64 byte sequence and its rank); its few hundred kilobytes are broadcast.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        send_code(spark)
        path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        with open(path, "rb") as source:
            self._ranks = spark.sparkContext.broadcast(source.read())

    def encode(self, text: Column) -> Column:
        """A struct of ``ids`` and ``offsets``, the byte at which each id starts
        in the text.  Null and empty texts have no ids."""
        ranks = self._ranks

        @F.arrow_udf("struct<ids:array<int>,offsets:array<int>>")
        def encoded(texts: pa.Array) -> pa.Array:
            vocabulary = loaded(ranks)
            # Of a whole batch only 32-bit ids and offsets are held at a time.
            parts = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.int64))]
            for group in groups(t.as_py() or "" for t in texts):
                ids, counts = vocabulary.encode(group)
                parts.append((ids, vocabulary.offsets(ids, counts), counts))
            ids, at, counts = map(np.concatenate, zip(*parts))
            bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            return pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (ids, at)], ["ids", "offsets"])

        return encoded(text)

    def encode_and_decode(self, text: Column) -> Column:
        """A struct of each text's ``ids`` and the ``decoded`` bytes they stand for.

        One Python step does both, so a task keeps one worker and one vocabulary,
        and the ids of a text don't travel back to be decoded."""
        ranks = self._ranks

        @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
        def both(texts: pa.Array) -> pa.Array:
            vocabulary = loaded(ranks)
            parts = [pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.binary())]))]
            for group in groups(t.as_py() or "" for t in texts):
                ids, counts = vocabulary.encode(group)
                data, at = vocabulary.decode(ids)
                bounds = np.concatenate([[0], np.cumsum(counts)])
                byte_bounds = np.append(at, len(data))[bounds].astype(np.int32)
                decoded = pa.Array.from_buffers(pa.binary(), len(group), [None, pa.py_buffer(byte_bounds), pa.py_buffer(data)])
                parts.append(pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)), decoded], ["ids", "decoded"]))
            return pa.concat_arrays(parts)

        return both(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that ``ids`` stand for; none for null."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def decoded(lists: pa.Array) -> pa.Array:
            vocabulary = loaded(ranks)
            rows = []
            for one in lists:
                data, _ = vocabulary.decode(one.values.to_numpy() if one.is_valid else np.empty(0, np.int32))
                rows.append(data.tobytes())
            return pa.array(rows, pa.binary())

        return decoded(ids)


_VOCABULARIES: dict[int, Vocabulary] = {}


def loaded(ranks) -> Vocabulary:
    """The vocabulary of a broadcast rank file, parsed once per Python worker."""
    data = ranks.value
    if id(data) not in _VOCABULARIES:
        _VOCABULARIES.clear()
        _VOCABULARIES[id(data)] = Vocabulary(data)
        _VOCABULARIES[id(data)].source = data  # keeps the id from being reused
    return _VOCABULARIES[id(data)]
