"""Alignment of the tokens that two tokenizers cut the same text into.

Tokens are intervals of bytes.  The intervals of both tokenizers are sorted by
their starts, and a running maximum of their ends shows where the text can be cut
without cutting a token: where a start reaches it.  Between two cuts lies a group,
the smallest piece of text that both tokenizers cover with whole tokens.  Within
groups every pair of overlapping tokens is a link.

Over a whole corpus, how often two token ids are linked tells which ids stand for
the same text in both vocabularies.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.llm.common import groups, stored
from halfstar.session import send_code

# Pairs that hold at least this share of all links are sent to every executor:
# by their share there are at most 500,000 of them, whatever the corpus.
COMMON_SHARE = 1 / 500_000
# So many characters are tokenized at a time: tokens take some hundred times more memory.
GROUP_CHARS = 200_000
# How byte-level tokenizers split a text unless told otherwise.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Up to this length no run of blanks exhausts the stack of the fast form.
FAST_CHARS = 50_000


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it
    is printable and no blank, else the next free one from U+0100 up."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class ByteTable:
    """Byte strings by number, looked up for many numbers at once."""

    def __init__(self, values: list[bytes]):
        self.lengths = np.array([len(v) for v in values], np.int64)
        self._first = np.cumsum(self.lengths) - self.lengths
        self._bytes = np.frombuffer(b"".join(values), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of ``ids`` laid end to end."""
        lengths = self.lengths[ids]
        at = np.cumsum(lengths) - lengths
        return self._bytes[np.repeat(self._first[ids] - at, lengths) + np.arange(lengths.sum())]


def _ranked(tokenizer: dict, byte_of: dict[str, int]):
    """The same tokenizer in a form that is several times faster, if it has one: its
    ids must follow the order of its merges, and it must split by ``WORDS`` alone."""
    from tiktoken import Encoding

    model, split = tokenizer["model"], tokenizer["pre_tokenizer"] or {}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model.get("merges", [])]
    ids = [model["vocab"].get(token, -1) for token in merged]
    plain = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
    if not plain or tokenizer["normalizer"] or ids != sorted(set(ids)) or len(ids) + 256 > len(model["vocab"]):
        return None
    known = {*merged, *byte_of}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token in known}
    return Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer with byte fallback (B).

    Here the ids of B follow those of A: B's id ``i`` is ``self.n_a + i``.
    """

    def __init__(self, a_file: bytes, b_file: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_buffer(a_file), SentencePieceProcessor(model_proto=b_file)
        self._a.encode_special_tokens = True
        byte_of = byte_characters()
        self._fast_a = _ranked(json.loads(a_file), byte_of)
        names = {i: t for t, i in self._a.get_vocab(with_added_tokens=True).items()}
        self.n_a = max(names) + 1
        tokens = [bytes(byte_of[c] for c in names.get(i, "")) for i in range(self.n_a)]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        tokens += [bytes.fromhex(p[3:5]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("\u2581", " ").encode()
                   for p in pieces]
        self.tokens = ByteTable(tokens)
        # Each id's decimal digits, and a place for what separates it from the next.
        self.names = ByteTable([b"%d," % i for n in (self.n_a, len(pieces)) for i in range(n)])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text by A and by B, both empty where the text is or where
        one of them doesn't give back a blank and the text."""
        a_ids = [np.array(self._fast_a.encode_ordinary(" " + t) if self._fast_a and len(t) <= FAST_CHARS
                          else self._a.encode(" " + t, add_special_tokens=False).ids, np.int64) for t in texts]
        b_ids = [np.array(ids, np.int64) + self.n_a for ids in self._b.encode(texts, num_threads=1)]
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or any(self.tokens.joined(ids[i]).tobytes() != whole for ids in (a_ids, b_ids)):
                a_ids[i] = b_ids[i] = np.empty(0, np.int64)
        return a_ids, b_ids

    def align(self, texts: list[str]) -> Alignment:
        """Groups and links of the tokens of each text, for many texts at once."""
        a_ids, b_ids = self.encode(texts)
        n_a, n_b = (np.array([len(x) for x in ids]) for ids in (a_ids, b_ids))
        ids = np.concatenate([*a_ids, *b_ids])
        doc = np.concatenate([np.repeat(np.arange(len(texts)), n) for n in (n_a, n_b)])
        # The texts lie end to end, and both tokenizers cover each with the same bytes.
        lengths, split = self.tokens.lengths[ids], n_a.sum()
        ends = np.concatenate([np.cumsum(lengths[:split]), np.cumsum(lengths[split:])])
        starts = ends - lengths
        order, group = coalesced(starts, ends, ids >= self.n_a)
        # Links: the B tokens that end after an A token's start and start before its end.
        first = np.searchsorted(ends[split:], starts[:split], "right")
        n_links = np.searchsorted(starts[split:], ends[:split], "left") - first
        at = np.cumsum(n_links) - n_links
        linked = ids[split:][np.repeat(first - at, n_links) + np.arange(n_links.sum())]
        n_pairs = self.n_a * len(self.tokens.lengths)
        found, counts = np.unique(np.repeat(doc[:split] * n_pairs + ids[:split], n_links) + linked * self.n_a, return_counts=True)
        found_doc, pair = np.divmod(found, n_pairs)
        per_doc = [np.bincount(d, weights, len(texts)).astype(np.int64) for d, weights in (
            (doc[order], np.diff(group, prepend=-1)), (doc[:split], n_links), (found_doc, None))]
        return Alignment(n_a, n_b, *per_doc, self.written(ids[order], group, doc[order], len(texts)),
                         pair % self.n_a, pair // self.n_a - self.n_a, counts)

    def written(self, ids: np.ndarray, group: np.ndarray, doc: np.ndarray, n_docs: int) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: A ids, then B ids, in order."""
        order = np.lexsort((ids >= self.n_a, group))  # a stable sort: tokens of one side stay in order
        ids, group, doc = ids[order], group[order], doc[order]
        chars, lengths = self.names.joined(ids), self.names.lengths[ids]
        side = ids >= self.n_a
        chars[np.cumsum(lengths)[:-1] - 1] = np.where(
            group[1:] != group[:-1], ord(";"), np.where(side[1:] != side[:-1], ord("|"), ord(",")))
        text = chars.tobytes().decode("ascii")
        stops = np.cumsum(np.bincount(doc, lengths, n_docs).astype(np.int64)).tolist()
        return [text[i:max(i, j - 1)] for i, j in zip([0, *stops], stops)]


class Alignment(NamedTuple):
    """Per text its numbers of tokens, groups, links and distinct linked pairs, and
    its groups as text; then all texts' pairs in order, with their links."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    n_pairs: np.ndarray
    groups: list[str]
    a: np.ndarray
    b: np.ndarray
    links: np.ndarray


def coalesced(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of intervals by start and side, and the number of each one's group
    in that order.  A group opens where a start reaches all ends before it."""
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), np.int64)
    opens[1:] = starts[order][1:] >= reached[:-1]
    return order, np.cumsum(opens) - 1


_PAIRS: dict[int, TokenizerPair] = {}


def _loaded(files) -> TokenizerPair:
    """The tokenizers of two broadcast files, built once per Python worker."""
    data = files.value
    if id(data) not in _PAIRS:
        _PAIRS.clear()
        _PAIRS[id(data)] = TokenizerPair(*data)
        _PAIRS[id(data)].source = data  # keeps the id from being reused
    return _PAIRS[id(data)]


PAIRS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("links", pa.int64())]))


def aligned_tokens(docs: DataFrame, text_col: str = "text", a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """Both tokenizers' tokens of each text, aligned.

    A reads a blank and the text; B adds the blank itself.  Returns ``row`` (the
    other input columns), ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, the
    ``groups`` as text (``a1,a2|b1;a3|b2,b3``) and the distinct linked ``pairs`` of ids
    with their numbers of links.  Null and empty texts, and those that a tokenizer
    changes, have no tokens: all numbers are 0.  Repeated rows stay.

    The files are read on the machine that plans the job and broadcast (2 MB); by
    default they are looked up in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    send_code(spark)
    data = []
    for path, name in ((a_file, "byte_bpe_50k.json"), (b_file, "piece_bpe_32k.model")):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as source:
            data.append(source.read())
    files = spark.sparkContext.broadcast(tuple(data))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _loaded(files)
        for batch in batches:
            at = 0
            for texts in groups((t.as_py() or "" for t in batch["text"]), GROUP_CHARS):
                found = tokenizers.align(texts)
                pairs = pa.StructArray.from_arrays([pa.array(found.a, pa.int32()), pa.array(found.b, pa.int32()),
                                                    pa.array(found.links)], fields=list(PAIRS.value_type))
                bounds = pa.array(np.concatenate([[0], np.cumsum(found.n_pairs)]), pa.int32())
                yield pa.record_batch([batch["row"].slice(at, len(texts)), *map(pa.array, found[:4]), pa.array(found.groups, pa.string()),
                                       pa.ListArray.from_arrays(bounds, pairs)],
                                      names=["row", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])
                at += len(texts)

    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(None).cast("int").alias("none")]
    rows = docs.select(F.struct(*rest).alias("row"), F.col(text_col).alias("text"))
    found = T.StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, groups string, "
                                 "pairs array<struct<a:int,b:int,links:long>>")
    return rows.mapInArrow(aligned, T.StructType([rows.schema["row"], *found.fields]))


def rated_links(aligned: DataFrame, row: str, pairs: str, common_share: float = COMMON_SHARE) -> tuple[DataFrame, DataFrame]:
    """How well each row's links agree with those of the whole corpus.

    ``aligned`` must be a written table.  Returns the pairs of the corpus (``a``,
    ``b``, ``count`` of links, and ``best``: no other partner of ``b`` has more), and
    for each ``row`` that has links ``n_best``, those whose pair is best, and
    ``count_sum``, the sum of their pairs' counts.

    Pairs with ``common_share`` of all links or more make up most links but are
    few, so they are broadcast; links of the others are shuffled to their counts,
    where none of them is frequent enough to weigh on a task.
    """
    links = aligned.select(row, F.inline(pairs))
    of_b = Window.partitionBy("b")  # at most as many rows as A has ids
    counts = stored(links.groupBy("a", "b").agg(F.sum("links").alias("count"))
                    .withColumn("best", F.col("count") == F.max("count").over(of_b)), "linked-pairs")
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = counts.where(F.col("count") >= common_share * total)
    rare = counts.where(F.col("count") < common_share * total)
    near = links.join(F.broadcast(common), ["a", "b"])
    far = links.join(F.broadcast(common.select("a", "b")), ["a", "b"], "left_anti").join(rare, ["a", "b"])

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(row).agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                     F.sum(F.col("links") * F.col("count")).alias("count_sum"))

    both = summed(near).unionByName(summed(far))
    return counts, both.groupBy(row).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
