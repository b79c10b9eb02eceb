"""From raw documents to token ids: the corpus pipeline.

Each stage takes the documents that its predecessor kept (as written to Parquet)
and the folder of the corpus tables, and returns the documents it keeps:

1. drop documents of low quality,
2. drop lines that many documents share,
3. keep one document of each group of near duplicates,
4. drop documents contaminated with benchmark passages,
5. encode what is left.

``run(spark, data_dir)`` applies all stages to the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.byte_pairs import ByteBpe
from halfstar.llm.common import corpus_table, stored
from halfstar.llm.jobs import quality_model
from halfstar.llm.line_runs import count_in_batches
from halfstar.llm.phrase_index import contamination
from halfstar.llm.shingle_join import near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that probably carry the quality label 1."""
    model = quality_model(docs, corpus_table(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= 0.3)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that five or more share; their last holder keeps them."""
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return count_in_batches(docs).clean(docs, min_docs=5) \
        .select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    others = near_duplicates(docs).where(F.col("id") != F.col("class_id"))
    return docs.join(others.select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = contamination(docs, corpus_table(spark, data_dir, "benchmark")).where("contaminated")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids and their byte offsets in place of the text."""
    return docs.select("doc_id", "lang", "source", ByteBpe(spark).encode(F.col("text")).alias("tokens")) \
        .select("doc_id", "lang", "source", F.size("tokens.ids").cast("long").alias("n_tokens"), "tokens.ids", "tokens.offsets")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of all documents that the stages keep."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
