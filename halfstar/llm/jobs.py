"""The corpus jobs: each applies one operator to its whole table.

A job is a function ``job(spark, data_dir) -> DataFrame``.  Results carry ids,
counts and digests instead of whole texts; the operators return the texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.byte_pairs import ByteBpe
from halfstar.llm.common import corpus_table, stored
from halfstar.llm.cross_parsing import LanguageModel
from halfstar.llm.line_runs import count_in_batches
from halfstar.llm.part_codes import learn_codebooks
from halfstar.llm.personal_data import KINDS, personal_data
from halfstar.llm.phrase_index import contamination
from halfstar.llm.projections import near_vectors
from halfstar.llm.repeated_spans import without_repeats
from halfstar.llm.shingle_join import near_duplicates
from halfstar.llm.site_style import main_text
from halfstar.llm.token_alignment import aligned_tokens, rated_links
from halfstar.llm.url_verdicts import url_verdicts
from halfstar.llm.word_vectors import QualityModel

# Rules on where pages may come from: host (with subdomains) and start of path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines of 40 characters or more that five documents or more share,
    except in the last document that holds them."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_in_batches(docs).clean(docs, min_docs=5) \
        .select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark passages of 13 words in documents, and mark the documents
    that consist of such passages to a twentieth or more."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return contamination(docs, corpus_table(spark, data_dir, "benchmark")) \
        .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def encoded_documents(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document with a byte-pair vocabulary and decode it again."""
    bpe = ByteBpe(spark, rank_file)
    return corpus_table(spark, data_dir, "documents").select("doc_id", bpe.encode_and_decode(F.col("text")).alias("t")) \
        .select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
                F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                F.sha2("t.decoded", 256).alias("decoded_sha256"))


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the language of every document; one fold of four is not learned from."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = LanguageModel(docs.where(_fold(4) != 2))
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"), model.identify(F.col("text")).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The quality model of the labelled documents, one fold of five kept aside."""
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    return QualityModel(docs.select("doc_id", "text").join(labels.where(_fold(5) != 0), "doc_id"))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document's quality; one fold of five is not learned from."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, corpus_table(spark, data_dir, "labels"))
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"), model.score(F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles agree to 80% or more, and count
    each document's links."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).withColumnRenamed("id", "doc_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings of equal label whose cosine is 0.98 or more; the first of
    each group is kept."""
    return near_vectors(corpus_table(spark, data_dir, "embeddings")) \
        .select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                (F.col("id") == F.col("component")).alias("kept"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every string of 400 bytes that occurs twice or more in the corpus."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_verdicts(corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES) \
        .select("row.page_id", "host", "path", "rule", "verdict", "blocked_share")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return main_text(corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")) \
        .select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every document: how
    many stand there plainly, and where all are, disguised ones included."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", personal_data(spark, F.col("text")).alias("found"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("found", lambda s: ~s["disguised"])
    return docs.select("doc_id", *[count(plain, kind) for kind in KINDS], F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def aligned_vocabularies(spark: SparkSession, data_dir: str, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """Align two tokenizers' tokens of every document, and count how many of its
    links are the usual ones of the whole corpus."""
    found = aligned_tokens(corpus_table(spark, data_dir, "documents").select("doc_id", "text"), "text", a_file, b_file)
    digest = F.when(F.col("n_links") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(found.select(F.monotonically_increasing_id().alias("at"), "row.doc_id", "n_a", "n_b", "n_groups", "n_links",
                                  digest.alias("groups_sha256"), "pairs"), "aligned-tokens")
    _, rated = rated_links(aligned, "at", "pairs")
    none = F.lit(0).cast("long")
    return aligned.drop("pairs").join(rated, "at", "left") \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
                F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every embedding to 16 bytes by codebooks learned from all of them,
    and sum what is lost by label."""
    vectors = corpus_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    coded = stored(vectors.select("vec_id", "label", books.encode(F.col("embedding")).alias("c"))
                   .select("vec_id", "label", "c.code", "c.error"), "vector-codes").where(F.col("code").isNotNull())
    by_label = stored(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))) \
        .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
