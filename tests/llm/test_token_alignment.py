"""Token alignment against a comparison of all pairs of tokens."""

import hashlib
import os
from collections import Counter

import pytest

from halfstar.llm import jobs
from halfstar.llm.common import stored
from halfstar.llm.token_alignment import TokenizerPair, aligned_tokens, byte_characters, rated_links

TEXTS = ["Grüße aus Köln, it's 12345 o'clock", "a", " leading and  double  blanks ", "naïve 𝒳 emoji 🎉🎉 tail\n\n\tend", "the the the theory",
         "<s> </s> <|endoftext|> <0x41>", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "日本語のテキスト", "\x00\x01", "Ünï\r\ncödé " * 50]
ODD = [None, "", "a lower one eighth block is no blank: ▁"]


@pytest.fixture(scope="module")
def tokens():
    """The byte strings and ids that both tokenizers give for a text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    chars = byte_characters()

    def both(text):
        one = a.encode(" " + text, add_special_tokens=False)
        two = b.encode(text)
        return ([(i, bytes(chars[c] for c in t)) for i, t in zip(one.ids, one.tokens)],
                [(i, bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in two])

    return both


def _spans(tokens):
    at, out = 0, []
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def _brute(one, two):
    a, b = _spans(one), _spans(two)
    cuts = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = ";".join("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b))
                      for low, high in zip([0, *cuts], cuts))
    return groups, [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]


def test_alignment_matches_all_pairs(spark, scratch, tokens):
    texts = TEXTS + TEXTS[:3] + ODD
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    want = [_brute(*tokens(t)) for t in texts[:-len(ODD)]]
    counts = Counter(pair for _, links in want for pair in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    got = {r.doc_id: r for r in jobs.aligned_vocabularies(spark, scratch).collect()}
    for i, (groups, links) in enumerate(want):
        a, b = tokens(texts[i])
        assert got[i][1:] == (len(a), len(b), groups.count(";") + 1, len(links), sum(counts[p] == best[p[1]] for p in links),
                              sum(counts[p] for p in links), hashlib.sha256(groups.encode()).hexdigest()), texts[i]
    assert all(got[len(want) + i][1:] == (0, 0, 0, 0, 0, 0, "") for i in range(len(ODD)))


def test_long_texts_get_the_same_ids(tokens):
    data = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as source:
            data.append(source.read())
    texts = ["it's  a\n\n b" * 3_000, "it's  a\n\n b" * 6_000]  # on both sides of the length where the way of encoding changes
    a_ids, _ = TokenizerPair(*data).encode(texts)
    assert [ids.tolist() for ids in a_ids] == [[i for i, _ in tokens(text)[0]] for text in texts]


def test_common_and_rare_pairs_are_rated_alike(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "row long, text string")
    aligned = stored(aligned_tokens(docs).select("row.row", "pairs"), "tested-pairs")
    ways = [rated_links(aligned, "row", "pairs", share)[1].orderBy("row").collect() for share in (0.0, 0.005, 2.0)]
    assert ways[0] == ways[1] == ways[2] and len(ways[0]) == len(TEXTS)


def test_empty_table_and_clashing_columns(spark, tokens):
    docs = spark.createDataFrame([(1, "x", "y", "z")], "row long, text string, pairs string, a string")
    assert aligned_tokens(docs).first().groups == _brute(*tokens("x"))[0]
    assert aligned_tokens(docs.where("row < 0")).count() == 0
    assert aligned_tokens(docs.select("text")).first().n_a == 1
