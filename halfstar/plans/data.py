"""Derived tables shared by the jobs of one input folder.

``RatingData`` builds each derived table once and writes it to the shared
work folder (``spark.checkpoint.dir``): usable ratings with their genres,
the labelled hold-out split (partitioned by ``split``), the inner tuning
split (partitioned by ``part``) and model statistics.  Later jobs read the
written tables, so a lost executor or a second job never redraws a split,
and reading only ``dev`` rows prunes the ``val`` partition at the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar import session
from halfstar.operators import cleaning, split
from halfstar.operators.model import AdditiveModel, EffectStatistics, fit_statistics
from halfstar.sources import tables

HOLDOUT_PERCENT = 10
HOLDOUT_SEED = 1
TUNING_PERCENT = 30
TUNING_SEED = 42
FINAL_LAM_USER = 5
FINAL_LAM_UG = 5


class RatingData:
    """Derived tables over the rating tables in ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    # -- raw tables -------------------------------------------------------
    def ratings(self) -> DataFrame:
        return tables.ratings(self.spark, self.base_dir)

    def titles(self) -> DataFrame:
        return tables.titles(self.spark, self.base_dir)

    @cached_property
    def _inputs(self) -> list:
        return [self.base_dir, tables.fingerprint(self.spark, self.base_dir, "ratings", "titles")]

    # -- usable ratings ---------------------------------------------------
    def usable(self) -> DataFrame:
        """Usable ratings (half-star scale, once per rating_id) with their
        film's genres, null for a film missing from the catalogue."""
        def build():
            u = cleaning.usable_ratings(self.ratings())
            cat = self.titles().select("item_id", "genres")
            return cleaning.with_genres(u, cat).select(
                "rating_id", "user_id", "item_id", "rating", "rated_at", "received_at", "genres")
        return session.materialize(self.spark, "usable", self._inputs, build)

    def enriched(self) -> DataFrame:
        """Usable ratings with title, genres, release year and cell text."""
        u = self.usable().drop("genres", "received_at")
        return cleaning.enrich(u, self.titles())

    # -- hold-out split ---------------------------------------------------
    def rating_cuts(self) -> list[float]:
        return split.exact_quantiles(self.usable(), "rating")

    def holdout(self) -> DataFrame:
        """Every usable rating (without its arrival time) with ``stratum``, ``candidate``, ``user_unseen``,
        ``item_unseen`` and ``split``; written partitioned by ``split``."""
        folder = f"{session.work_root(self.spark)}/holdout/" \
                 f"{session.table_key('holdout', HOLDOUT_PERCENT, HOLDOUT_SEED, *self._inputs)}"
        if not session.is_complete(self.spark, folder):
            drawn, _ = split.stratified_split(self.usable().drop("received_at"), by="rating", key="rating_id",
                                              percent=HOLDOUT_PERCENT, seed=HOLDOUT_SEED)
            labelled = split.repair_coverage(drawn, save=session.stored)
            session.write_table(labelled, folder, partition_by=["split"], note="holdout")
        return session.read_table(self.spark, folder)

    def dev(self) -> DataFrame:
        return self.holdout().where(F.col("split") == "dev")

    def val(self) -> DataFrame:
        return self.holdout().where(F.col("split") == "val")

    # -- inner tuning split -----------------------------------------------
    def tuning(self) -> DataFrame:
        """Every dev row with ``tuning_stratum`` and ``part`` ('train' or
        'test'), drawn on the film id with no repair; written by ``part``."""
        folder = f"{session.work_root(self.spark)}/tuning/" \
                 f"{session.table_key('tuning', TUNING_PERCENT, TUNING_SEED, *self._inputs)}"
        if not session.is_complete(self.spark, folder):
            dev = self.dev().select("rating_id", "user_id", "item_id", "rating", "genres")
            drawn, _ = split.stratified_split(dev, by="item_id", key="rating_id", percent=TUNING_PERCENT,
                                              seed=TUNING_SEED, stratum="tuning_stratum", flag="_test")
            parted = drawn.withColumn("part", F.when(F.col("_test"), "test").otherwise("train")) \
                .drop("_test")
            session.write_table(parted, folder, partition_by=["part"], note="tuning")
        return session.read_table(self.spark, folder)

    def inner_train(self) -> DataFrame:
        return self.tuning().where(F.col("part") == "train")

    def inner_test(self) -> DataFrame:
        return self.tuning().where(F.col("part") == "test")

    # -- model statistics -------------------------------------------------
    def _stats(self, name: str, train) -> EffectStatistics:
        """Model statistics of a training set, fitted once per input and
        written, so every later job loads them instead of refitting."""
        folder = f"{session.work_root(self.spark)}/{name}/{session.table_key(name, *self._inputs)}"
        if not session.is_complete(self.spark, folder):
            rows = train().select("user_id", "item_id", "genres", "rating")
            fit_statistics(rows, checkpoint=False).save(folder)
        return EffectStatistics.load(self.spark, folder)

    @cached_property
    def dev_stats(self) -> EffectStatistics:
        return self._stats("dev_stats", self.dev)

    @cached_property
    def inner_stats(self) -> EffectStatistics:
        return self._stats("inner_stats", self.inner_train)

    def final_model(self) -> AdditiveModel:
        return self.dev_stats.model(FINAL_LAM_USER, FINAL_LAM_UG)

    def model_folder(self) -> str:
        return f"{session.work_root(self.spark)}/model/" \
               f"{session.table_key('final-model', FINAL_LAM_USER, FINAL_LAM_UG, *self._inputs)}"

    def saved_final_model(self) -> str:
        """Fit the final model on dev once, write it, and return its folder."""
        folder = self.model_folder()
        if not session.is_complete(self.spark, folder):
            self.final_model().save(folder, fitted_on="dev of the 10% rating-stratified hold-out")
        return folder
