"""Corpus operators over documents against brute force on small rows."""

import base64
import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from halfstar.llm import jobs
from halfstar.llm.byte_pairs import ByteBpe, Vocabulary
from halfstar.llm.common import hashed_sample
from halfstar.llm.cross_parsing import LanguageModel, LanguageParser, suffix_automaton
from halfstar.llm.line_runs import LineRuns, count_in_batches
from halfstar.llm.phrase_index import PhraseIndex, contamination
from halfstar.llm.repeated_spans import without_repeats
from halfstar.llm.shingle_join import near_duplicates
from halfstar.llm.word_vectors import QualityModel

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture()
def odd_documents(spark):
    """Made-up documents: null id, null and empty texts, blanks, a repeated row, a
    very long text, and columns named like the operators' own."""
    rows = [(None, "no id here", "a"), (1, None, "b"), (2, "", "c"), (3, " \n\t ", "d"), (4, "same row", "e"),
            (4, "same row", "e"), (5, "word " * 40_000, "f"), (6, "x" * 120_000, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string").selectExpr(
        "*", "doc_id AS doc", "text AS body", "1 AS pos", "'k' AS term")


@pytest.fixture()
def no_documents(odd_documents):
    return odd_documents.where("doc_id = -1")


def random_words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


# line runs

def test_repeated_lines_stay_only_in_the_last_document(spark):
    line = "This line is long enough to be counted, surely."
    docs = spark.createDataFrame([(i, f"own {i}\n  {line.upper() if i % 2 else line}\t\nshort") for i in range(6)], "doc_id long, text string")
    kept = {r.row.doc_id: (r.kept_text, r.n_lines, r.n_dropped) for r in count_in_batches(docs).clean(docs, 5).collect()}
    assert kept[2] == ("own 2\nshort", 3, 1)
    assert kept[5] == (f"own 5\n  {line.upper()}\t\nshort", 3, 0)


def test_runs_are_merged_and_counts_do_not_depend_on_batches(spark):
    docs = spark.createDataFrame([(i, "a line that is shared by all of the documents") for i in range(9)], "doc_id long, text string")
    runs = LineRuns(spark, fanout=2)
    for i in range(9):
        runs.add(docs.where(F.col("doc_id") == i))
    assert [len(level) for level in runs.levels] == [1, 0, 0, 1]
    assert [r.n_docs for r in runs.repeated(5).collect()] == [9]
    assert [r.row.doc_id for r in runs.clean(docs, 5).where("n_dropped = 0").collect()] == [0]  # the first one added


@pytest.mark.parametrize("batches,fanout", [(1, 4), (4, 4), (7, 2)])
def test_line_removal_matches_brute_force(spark, batches, fanout):
    draw = random.Random(5)
    shared = [f"{word} is the start of line number {i} of the shared ones" for i, word in enumerate(random_words(6, 12))]
    texts = ["\n".join(draw.choices([*shared, "short", "", " \t" + shared[0].upper()], k=draw.randrange(6))) for _ in range(60)]
    keys = [[line.strip(" \t").lower() for line in text.split("\n")] for text in texts]
    holders = {key: [i for i, own in enumerate(keys) if key in own] for own in keys for key in own if len(key) >= 40}
    want = {i: "\n".join(line for line, key in zip(text.split("\n"), keys[i])
                         if len(holders.get(key, [])) < 5 or holders[key][-1] == i) for i, text in enumerate(texts)}
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(5)
    assert {r.row.doc_id: r.kept_text for r in count_in_batches(docs, batches, fanout=fanout).clean(docs, 5).collect()} == want


def test_line_cleaning_of_odd_rows(odd_documents, no_documents):
    rows = count_in_batches(odd_documents).clean(odd_documents).collect()
    assert len(rows) == 8 and all(r.n_dropped == 0 for r in rows)
    assert [r.kept_text for r in rows if r.row.doc_id in (1, 2)] == ["", ""]
    assert count_in_batches(no_documents).clean(no_documents).count() == 0


# phrase index

def test_phrases_match_brute_force(spark):
    words = random_words(1, 30)
    draw = random.Random(2)
    items = [(i, " ".join(draw.choices(words, k=k))) for i, k in enumerate((20, 13, 4, 1))] + [(9, None), (10, "...")]
    texts = [" ".join(draw.choices(words, k=50)) for _ in range(10)]
    texts += [f"{texts[0]} {items[0][1].upper()}! {texts[1]}", items[1][1], " ".join(items[0][1].split()[3:17]), items[2][1] * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = PhraseIndex(docs, spark.createDataFrame(items, "item_id long, text string"))
    found = {r.doc_id: {(i.item_id, start) for p in r.phrases for i in p['items'] for start in p.starts} for r in index.matches().collect()}
    for doc, text in enumerate(texts):
        tokens, expected = re.findall("[a-z]+", text.lower()), set()
        for item, phrase in items[:4]:
            phrase = phrase.split()
            n = min(13, len(phrase))
            windows = [phrase[s:s + n] for s in range(len(phrase) - n + 1)]
            expected |= {(item, s) for s in range(len(tokens) - n + 1) if tokens[s:s + n] in windows}
        assert found[doc] == expected


def test_near_terms(spark):
    docs = spark.createDataFrame([(1, "one x x two"), (2, "one x x x x x two"), (3, "two one")], "doc_id long, text string")
    index = PhraseIndex(docs, spark.createDataFrame([(1, "one two")], "item_id long, text string"))
    assert sorted(r.doc_id for r in index.near("one", "two", 3).collect()) == [1, 3]


def test_contamination_needs_a_twentieth_of_the_words(spark):
    phrase = " ".join(random_words(3, 13))
    texts = [f"{phrase} {'other ' * 247}", f"{phrase} {'other ' * 248}", "other"]
    found = contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                          spark.createDataFrame([(7, phrase)], "item_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_hit, r.contaminated, r.items) for r in found] == [(13, True, ["7"]), (13, False, ["7"]), (0, False, [])]


def test_phrases_of_odd_rows(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "same row"), (1, "same row"), (None, "word word")], "item_id long, text string")
    rows = contamination(odd_documents, items).collect()
    assert len(rows) == 8 and sorted(r.doc_id for r in rows if r.contaminated) == [4, 4, 5]
    assert contamination(no_documents, items).count() == 0
    assert contamination(odd_documents, items.where("item_id = 5")).where("contaminated").count() == 0


def test_long_repetitive_texts_and_items(spark):
    docs = spark.createDataFrame([(1, "word " * 1_000_000), (2, "word " * 12)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word " * 100), (2, "word " * 50_000), (3, "word " * 12)], "item_id long, text string")
    found = contamination(docs, items).orderBy("doc_id").drop("phrases").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in found] == [(1_000_000, 1_000_000, ["1", "2", "3"]), (12, 12, ["3"])]


# byte pairs

def test_pieces_and_merges_equal_the_pattern():
    with open(RANK_FILE, "rb") as ranks:
        vocabulary = Vocabulary(ranks.read())
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    draw = random.Random(4)
    parts = ["'", " ", "\n", "s", "re", "ll", "ve", "d", "A", "é", "日", "1", "٣", "!", " ", "　", "😀", "\x1c", "\x85"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(5000)] + ["ab" * 3000, " " * 2000 + "x", ""]
    ids, counts = vocabulary.encode(texts)
    for text, part in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert part.tolist() == reference.encode_ordinary(text)
        assert vocabulary.decode(part)[0].tobytes() == text.encode()


def test_encoding_round_trip_with_offsets(spark, odd_documents, no_documents):
    bpe = ByteBpe(spark, RANK_FILE)
    rows = odd_documents.select("text", bpe.encode(F.col("text")).alias("t")) \
        .select("text", "t", bpe.decode(F.col("t.ids")).alias("back")).collect()
    assert all(bytes(r.back).decode() == (r.text or "") for r in rows)
    with open(RANK_FILE, "rb") as ranks:
        first = base64.b64decode(ranks.readline().split()[0])
    assert first
    assert all(r.t.offsets == sorted(r.t.offsets) and r.t.offsets[:1] in ([], [0]) for r in rows)
    assert no_documents.select(bpe.encode(F.col("text"))).count() == 0


def test_encoding_and_decoding_in_one_step(spark, odd_documents, no_documents):
    docs = odd_documents.select("text").unionByName(spark.range(40).selectExpr("repeat(concat('né ', id), 40000) AS text"))
    bpe = ByteBpe(spark)
    rows = docs.select("text", bpe.encode_and_decode(F.col("text")).alias("t"), bpe.encode(F.col("text"))["ids"].alias("ids")).collect()
    assert len(rows) == 48 and all(r.t.ids == r.ids and r.t.decoded.decode() == (r.text or "") for r in rows)
    assert no_documents.select(bpe.encode_and_decode(F.col("text"))).count() == 0


def test_encoded_rows_stay_in_order_over_several_groups(spark):
    docs = spark.range(0, 40, 1, 1).selectExpr("id", "repeat(concat(id, ' été '), if(id % 4 = 3, 0, 50000)) AS text")
    bpe = ByteBpe(spark, RANK_FILE)
    back = docs.select("text", bpe.decode(bpe.encode(F.col("text"))["ids"]).cast("string").alias("back"))
    assert (back.count(), back.where("text = back").count()) == (40, 40)


# language and quality

def test_training_sample_counts_repeated_rows_once(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("x"))
    sample = [r.x for r in hashed_sample(rows, 100).collect()]
    first = [r.x for r in rows.distinct().orderBy(F.xxhash64("x")).limit(100).collect()]
    assert sorted(sample) == sorted(first) and len(set(sample)) == 100
    assert hashed_sample(rows, 50_000).count() == rows.distinct().count()
    assert hashed_sample(rows.where("x < 0"), 100).count() == 0


def test_automaton_accepts_exactly_the_substrings():
    text = b"abcbcabba"
    automaton = suffix_automaton(text)

    def accepts(word):
        state = 0
        for byte in word:
            state = automaton[state].get(byte)
            if state is None:
                return False
        return True

    for n in range(1, 5):
        for word in itertools.product(b"abc", repeat=n):
            assert accepts(word) == (bytes(word) in text)


def test_phrases_do_not_depend_on_neighbouring_texts():
    samples = {"aa": " ".join(random_words(20, 300)).encode(), "bb": b"word " * 200, "cc": b"abc"}
    parser, draw = LanguageParser(samples), random.Random(21)
    texts = [" ".join(draw.choices(random_words(20, 300), k=draw.randint(0, 90))) for _ in range(60)]
    texts += ["word " * 3000, samples["aa"].decode() * 2, "wordword " * 500, "", "x"]

    def phrases(sample, text):
        count, phrase = 1, b""  # the last phrase ends with the text
        for i in range(len(text)):
            phrase += text[i:i + 1]
            if phrase not in sample:
                count, phrase = count + 1, text[i:i + 1] if text[i:i + 1] in sample else b""
        return count

    expected = [[phrases(samples[name], text.encode()) for text in texts] for name in parser.languages]
    assert np.allclose(parser.phrases(texts) / parser.weights[:, None], expected)


def test_languages_of_held_out_documents(spark, corpus_dir):
    truth = spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, corpus_dir).where("held_out").join(truth, "doc_id").collect()
    assert rows and np.mean([r.lang == r.lang_pred for r in rows]) > 0.95


def test_language_of_odd_rows(spark, odd_documents, no_documents):
    labelled = odd_documents.withColumn("lang", F.when(F.col("doc_id") != 6, "xx"))
    found = {r.doc_id: r.f for r in odd_documents.select("doc_id", LanguageModel(labelled).identify(F.col("text")).alias("f")).collect()}
    assert [found[i].lang for i in (1, 2, 3, 5)] == ["und", "und", "und", "xx"]
    nothing = LanguageModel(no_documents.withColumn("lang", F.lit("xx")))
    assert {r.f.lang for r in odd_documents.select(nothing.identify(F.col("text")).alias("f")).collect()} == {"und"}


def test_quality_separates_made_up_noise(spark, odd_documents):
    words = random_words(5, 200)
    draw = random.Random(6)
    rows = [(i, " ".join(w + "$$$" * (i % 3 == 0) for w in draw.choices(words, k=60)), int(i % 3 != 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = QualityModel(labelled.where("doc_id < 200"))
    held_out = labelled.where("doc_id >= 200").select("label", model.score(F.col("text")).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == r.label for r in held_out]) > 0.95
    assert all(0 <= r.p <= 1 for r in odd_documents.select(model.score(F.col("text")).alias("p")).collect())
    assert odd_documents.select(QualityModel(labelled.where("label = 7")).score(F.col("text")).alias("p")).distinct().collect()[0].p == 0.5


def test_models_learn_from_repeated_ids_once(spark):
    rows = [(i, " ".join(random_words(30 + i, 20)), "xx", i % 2) for i in range(40)]
    once = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    often = once.unionByName(once.where("doc_id = 3").crossJoin(spark.range(100)).drop("id"))
    first, second = (LanguageModel(docs).parser for docs in (once, often))
    assert np.array_equal(first.table, second.table) and first.weights == second.weights
    first, second = (QualityModel(docs).network for docs in (once, often))
    assert np.allclose(first.mean, second.mean) and first.share == second.share == 0.5


# repeated passages

def test_repeated_bytes_match_brute_force(spark):
    draw, length = random.Random(7), 60
    texts = ["".join(draw.choices("abé ", k=draw.randint(0, 400))) for _ in range(30)]
    texts += [texts[i][draw.randint(0, 50):][:draw.randint(40, 200)] + texts[i + 1] for i in range(10)] + ["a" * 300, texts[3], texts[3]]
    raw = [t.encode() for t in texts]
    strings = [s for r in raw for s in (r[i:i + length] for i in range(len(r) - length + 1))]
    seen, twice = set(), set()
    for s in strings:
        (twice if s in seen else seen).add(s)
    rows = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length).collect()
    for row in rows:
        body = raw[row.doc_id]
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - length + 1):
            if body[i:i + length] in twice:
                gone[i:i + length] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(body, gone) if not g)
        assert row.n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_repeated_bytes_of_odd_rows(odd_documents, no_documents):
    rows = {r.doc_id: r for r in without_repeats(odd_documents).collect()}
    assert rows[5].n_removed == 200_000 and rows[6].n_removed == 120_000 and rows[1].n_bytes == 0
    assert without_repeats(no_documents).count() == 0


# near duplicates

def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(8)
    texts = [random_words(10 + i, 120) for i in range(20)]
    for i in range(150):  # one large group and some small ones
        copy = list(texts[0] if i < 100 else texts[i % 20])
        for _ in range(draw.randint(0, 5)):
            copy[draw.randrange(len(copy))] = "new"
        texts.append(copy)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.n_links for r in near_duplicates(docs).orderBy("id").collect()] == links


def test_near_duplicates_of_odd_rows(spark, odd_documents, no_documents):
    rows = near_duplicates(odd_documents).collect()
    assert sorted((r.id, r.class_id, r.n_links) for r in rows) == [(i, i, 0) for i in range(1, 7)]
    assert near_duplicates(no_documents).count() == 0


def test_pair_right_at_the_threshold_is_linked(spark):
    words = random_words(22, 59)  # 55 shingles; the copy has 44 of them
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:48]))], "doc_id long, text string")
    assert [(r.class_id, r.n_links) for r in near_duplicates(docs).collect()] == [(1, 1)] * 2
