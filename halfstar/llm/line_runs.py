"""Removal of lines that many documents share, over levelled sorted runs.

The line keys of each batch of documents become one *run*: a table of
``(key hash, documents holding it)`` sorted by hash.  Before a batch adds its run,
its keys are anti-joined with the runs so far.  What is left are first sightings;
an anti-join of the batch's lines with these leaves the later sightings, which are
kept aside and dropped in the end if enough documents turn out to hold their key.
Most lines are unique, so little is kept aside.

When a level holds ``fanout`` runs they are merged into one run of the next level,
so ``n`` batches leave at most ``fanout * log(n)`` runs to look through and every
key is rewritten only once per level.

Everything is a DataFrame expression.  Keys are pre-aggregated before each
shuffle, so a line that a third of all documents share is one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import let, lower_ascii, stored

BLANKS = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashes(key: Column) -> list[Column]:
    """128 bits over two independently seeded hashes: distinct lines stay apart
    even among the trillions of lines of a very large corpus."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


class LineRuns:
    """Line counts of all documents added so far.

    A line's key is the line without blanks at either end and with A-Z
    lower-cased.  Keys shorter than ``min_chars`` code points are never counted
    or dropped.  Rows with the same id count as one document within a batch; a
    null text is one empty line; documents with a null id count but keep all lines.
    """

    def __init__(self, spark: SparkSession, min_chars: int = 40, fanout: int = 4):
        self.spark, self.min_chars, self.fanout = spark, min_chars, fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.later: list[DataFrame] = []

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Tell the first from the later sightings of a batch's lines, and count them
        as a new run.  Within a batch the document with the largest id comes first."""
        lines = self._keyed(docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
                            .select("doc", F.xxhash64("body").alias("body_hash"), F.posexplode(_lines(F.col("body"))).alias("pos", "line")))
        counted = stored(lines.select("doc", "h1", "h2").distinct().groupBy("h1", "h2")
                         .agg(F.count("*").alias("n_docs"), F.max("doc").alias("doc")).sortWithinPartitions("h1", "h2"), "line-run-0")
        first = counted
        for run in self.runs():
            first = first.join(run, ["h1", "h2"], "left_anti")
        self.later.append(stored(lines.join(first, ["h1", "h2", "doc"], "left_anti"), "later-lines"))
        self._push(counted.drop("doc"), 0)

    def _keyed(self, lines: DataFrame) -> DataFrame:
        """``lines`` with the hashes of the key in place of ``line``, without short keys."""
        rest = [c for c in lines.columns if c != "line"]
        return lines.withColumn("line", F.btrim("line", F.lit(BLANKS))) \
            .where(F.char_length("line") >= self.min_chars) \
            .select(*rest, lower_ascii(F.col("line")).alias("key")) \
            .select(*rest, *_hashes(F.col("key")))

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _push(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._push(stored(self._merged(full).sortWithinPartitions("h1", "h2"), f"line-run-{level + 1}"), level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy("h1", "h2").agg(F.sum("n_docs").alias("n_docs"))

    def repeated(self, min_docs: int) -> DataFrame:
        """Keys that at least ``min_docs`` documents hold."""
        if not self.runs():
            return self.spark.createDataFrame([], "h1 long, h2 long, n_docs long")
        return self._merged(self.runs()).where(F.col("n_docs") >= min_docs)

    def clean(self, docs: DataFrame, min_docs: int = 5, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
        """``docs``, all added before, without the later sightings of lines that
        ``min_docs`` documents or more share.

        Returns ``row`` (the other input columns), ``kept_text``, ``n_lines`` and
        ``n_dropped``.  Documents without such a line, and those with a null id, keep
        their text as it is (null becomes empty).
        """
        rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
        base = docs.select(F.struct(*rest).alias("row"), F.col(id_col).alias("doc"),
                           F.coalesce(F.col(text_col), F.lit("")).alias("body")) \
            .withColumn("body_hash", F.xxhash64("body"))
        # Written first: joined to a table, Spark can split the rows of a frequent line.
        repeated = stored(self.repeated(min_docs).select("h1", "h2"), "repeated-lines")
        drops = self.spark.createDataFrame([], "doc long, body_hash long, pos int")
        for i, lines in enumerate(self.later):
            found = lines.join(repeated, ["h1", "h2"]).select("doc", "body_hash", "pos")
            drops = drops.unionByName(found) if i else found
        drops = drops.groupBy("doc", "body_hash").agg(F.collect_set("pos").alias("drops"))
        kept = let(_lines(F.col("body")), lambda lines: F.array_join(F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("drops")),
            lambda i: F.get(lines, i)), "\n"))
        return base.join(drops, ["doc", "body_hash"], "left") \
            .select("row",
                    F.when(F.col("drops").isNull(), F.col("body")).otherwise(kept).alias("kept_text"),
                    F.size(_lines(F.col("body"))).cast("long").alias("n_lines"),
                    F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"))


def count_in_batches(docs: DataFrame, batches: int = 4, id_col: str = "doc_id",
                     text_col: str = "text", **settings) -> LineRuns:
    """Runs over a whole table, added as ``batches`` ranges of its ids from the
    largest down, so that the first sighting of a line is in its last document.

    The ranges are equal in width, so Parquet reads only the row groups of a
    range when the table is stored in id order.
    """
    runs = LineRuns(docs.sparkSession, **settings)
    low, high = docs.agg(F.min(id_col), F.max(id_col)).first()
    cuts = [] if low is None else [low + (high - low + 1) * i // batches for i in range(1, batches)]
    doc_id = F.col(id_col)
    for start, end in reversed([*zip([None, *cuts], [*cuts, None])]):
        part = docs
        if start is not None:
            part = part.where(doc_id >= start)
        if end is not None:
            part = part.where((doc_id < end) | doc_id.isNull() if start is None else doc_id < end)
        runs.add(part, id_col, text_col)
    return runs
