"""Search of benchmark phrases in a corpus through a positional inverted index.

The index stores where the *test terms* (words that the searched items hold)
occur: ``(term, document, position)``.  A phrase is found by taking the
positions of its rarest term, shifting them by the term's offset in the phrase,
and intersecting them with the shifted positions of its next rarest term.  What
is left is compared with the document's own words, so results are exact.  A phrase
that stands in many items, or many times in one, is searched once.

Everything is a DataFrame expression.  Common words are only counted (one row
per task and word before the shuffle); only positions of rare terms are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common import let, lower_ascii, stored

# Words are made of ASCII letters and digits and of every character beyond ASCII.
BETWEEN_WORDS = "[" + "".join(rf"\x{c:02x}" for c in range(128) if not chr(c).isalnum()) + "]+"
# Up to so many distinct test terms (tens of MB) are sent to every executor.
BROADCAST_TERMS = 500_000


def words(text: Column) -> Column:
    """The words of ``text`` in order, A-Z lower-cased; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


class PhraseIndex:
    """Positions in ``docs`` of the words that ``items`` hold.

    ``window`` consecutive words of an item make a phrase; an item of fewer
    words is one phrase; an item without words has none.
    """

    def __init__(self, docs: DataFrame, items: DataFrame, window: int = 13, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"):
        self.docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body"))
        self.window, self.id_col = window, id_col
        self.items = stored(
            items.select(F.col(item_col).alias("item_id"), words(F.col(item_text_col)).alias("item_words"))
            .where(F.size("item_words") > 0).distinct()
            .withColumn("item", F.monotonically_increasing_id()), "phrase-items")
        terms = stored(self.items.select(F.explode("item_words").alias("term")).distinct()
                       .withColumn("term_id", F.monotonically_increasing_id()), "test-terms")
        self.terms = F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms
        self.postings = stored(
            self.docs.select("doc", F.posexplode(words(F.col("body"))).alias("pos", "term"))
            .join(self.terms, "term").select("term_id", "doc", "pos"), "postings")
        self.phrases = stored(self._phrases().withColumn("phrase", F.monotonically_increasing_id()), "phrases")

    def _phrases(self) -> DataFrame:
        """Each distinct phrase once: its ``words``, the ``items`` that hold it, and its
        two rarest terms with their places in it.  Phrases with a word that no
        document holds are left out."""
        counts = self.postings.groupBy("term_id").agg(F.count("*").alias("n"))
        known = self.items.select("item", F.posexplode("item_words").alias("at", "term")) \
            .join(self.terms, "term").join(counts, "term_id", "left") \
            .groupBy("item").agg(F.array_sort(F.collect_list(F.struct("at", "n", "term_id"))).alias("known"))
        size = F.size("item_words")
        length = F.least(size, F.lit(self.window))

        def rarest(start: Column) -> Column:
            return F.slice(F.array_sort(F.transform(F.slice("known", start + 1, length), lambda w: F.struct(
                w["n"].alias("n"), (w["at"] - start).alias("at"), w["term_id"].alias("term_id")))), 1, 2)

        found = F.transform(F.sequence(F.lit(0), size - length), lambda start: F.when(
            F.forall(F.slice("known", start + 1, length), lambda w: w["n"].isNotNull()),
            F.struct(F.slice("item_words", start + 1, length).alias("words"), rarest(start).alias("best"))))
        return self.items.join(known, "item").select(F.struct("item_id").alias("item"), F.explode(found).alias("found")) \
            .where(F.col("found").isNotNull()) \
            .groupBy("found.words").agg(F.min("found.best").alias("best"), F.collect_set("item").alias("items")) \
            .withColumns({"first": F.col("best")[0], "second": F.element_at("best", -1)}) \
            .select("words", "items", F.col("first.at").alias("at1"), F.col("first.term_id").alias("term1"),
                    F.col("second.at").alias("at2"), F.col("second.term_id").alias("term2"))

    def near(self, first: str, second: str, within: int) -> DataFrame:
        """Places where two words of the items stand at most ``within`` words
        apart: the document id, ``first_pos`` and ``second_pos``."""
        def places(word: str) -> DataFrame:
            return self.postings.join(self.terms.where(F.col("term") == word), "term_id", "left_semi")

        block = F.floor(F.col("pos") / within)
        a = places(first).select("doc", F.col("pos").alias("first_pos"), block.alias("block"))
        b = places(second).select("doc", F.col("pos").alias("second_pos"),
                                  F.explode(F.array(block - 1, block, block + 1)).alias("block"))
        return a.join(b, ["doc", "block"]).where(F.abs(F.col("first_pos") - F.col("second_pos")) <= within) \
            .select(F.col("doc").alias(self.id_col), "first_pos", "second_pos")

    def _alignments(self) -> DataFrame:
        """Per document the phrases that may occur in it, each with the starts on
        which its two rarest terms agree."""
        rare = self.phrases.select(F.explode(F.array("term1", "term2")).alias("term_id")).distinct()
        places = stored(self.postings.join(rare, "term_id", "left_semi"), "rare-postings")
        start = F.col("pos") - F.col("at1")
        first = places.join(self.phrases, F.col("term_id") == F.col("term1")) \
            .select("doc", "phrase", start.alias("start"), F.col("term2").alias("term_id"), (start + F.col("at2")).alias("pos"))
        starts = stored(first.where(F.col("start") >= 0).join(places, ["doc", "term_id", "pos"], "left_semi")
                        .groupBy("doc", "phrase").agg(F.collect_set("start").alias("starts")), "phrase-starts")
        return starts.join(self.phrases.select("phrase", "words", "items"), "phrase") \
            .groupBy("doc").agg(F.collect_list(F.struct("items", "words", "starts")).alias("found"))

    def matches(self) -> DataFrame:
        """Every document with the phrases found in it.

        Returns a row per input row: its id, ``n_words`` and ``phrases``, an array
        with one entry for each distinct phrase: the ``items`` that hold it, its
        ``length`` and all its ``starts`` in the document, counted in words.  It is
        empty if nothing is found, as in documents with a null id.
        """
        def confirmed(doc_words: Column, hit: Column) -> Column:
            length = F.size(hit["words"])
            return F.struct(hit["items"].alias("items"), length.alias("length"), F.array_sort(F.filter(
                hit["starts"], lambda s: F.slice(doc_words, s + 1, length) == hit["words"])).alias("starts"))

        body_hash = F.xxhash64("body").alias("body_hash")
        found = self.docs.join(self._alignments(), "doc") \
            .select("doc", body_hash, let(words(F.col("body")), lambda w: F.filter(
                F.transform("found", lambda hit: confirmed(w, hit)), lambda p: F.size(p["starts"]) > 0)).alias("phrases")) \
            .where(F.size("phrases") > 0).dropDuplicates(["doc", "body_hash"])
        none = F.array().cast(found.schema["phrases"].dataType)
        return self.docs.select("doc", body_hash, F.size(words(F.col("body"))).cast("long").alias("n_words")) \
            .join(found, ["doc", "body_hash"], "left") \
            .select(F.col("doc").alias(self.id_col), "n_words", F.coalesce("phrases", none).alias("phrases"))


def covered(spans: Column) -> Column:
    """How many positions the ``(start, length)`` spans cover, overlaps once."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].cast("long").alias("start"), (s["start"] + s["length"]).cast("long").alias("end"))))
    return F.aggregate(
        ordered, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(a["end"], s["start"]))).alias("n"),
            F.greatest(a["end"], s["end"]).alias("end")),
        lambda a: a["n"])


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05, **columns) -> DataFrame:
    """Documents judged against benchmark items.

    Adds to the result of :meth:`PhraseIndex.matches` the number of words inside
    any found phrase (``n_hit``), the sorted distinct ``items`` found (as
    strings) and ``contaminated``: words are hit, and ``share`` of all or more.
    """
    found = PhraseIndex(docs, items, window, **columns).matches()
    spans = F.flatten(F.transform("phrases", lambda p: F.transform(
        p["starts"], lambda s: F.struct(s.alias("start"), p["length"].alias("length")))))
    names = F.flatten(F.transform("phrases", lambda p: F.transform(p["items"], lambda i: i["item_id"].cast("string"))))
    return found.withColumn("n_hit", covered(spans)).withColumn("items", F.array_sort(F.array_distinct(names))) \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / share) >= F.col("n_words")))
