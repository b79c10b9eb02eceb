"""Retraining of the final model on everything delivered since it was released."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar import session
from halfstar.functions.columns import rmse
from halfstar.operators.cleaning import with_genres
from halfstar.operators.model import AdditiveModel, fit_statistics
from halfstar.plans.archive_folder import build_rating_tables
from halfstar.plans.archives import merge_catalogue_updates
from halfstar.plans.data import FINAL_LAM_UG, FINAL_LAM_USER, RatingData
from halfstar.plans.ingest import upsert_rating_batch
from halfstar.sources import tables

EVENT = ["user_id", "item_id", "rated_at"]


def merged_events(history: DataFrame, archived: DataFrame, held_out: DataFrame) -> DataFrame:
    """One training history (``EVENT`` and ``rating``) from two sources: every event of
    ``history``, and those of ``archived`` that it lacks, without the ``held_out``
    events.  An event that was delivered again, from any source, stays held out.

    ``archived`` holds an event once.  All joins go by the whole event, so the history
    is shuffled once for them.
    """
    barred = held_out.select(EVENT)
    old = history.select(*EVENT, "rating").join(barred, EVENT, "left_anti")
    new = archived.select(*EVENT, F.col("rating").alias("_archived")).join(barred, EVENT, "left_anti")
    return old.join(new, EVENT, "full").select(*EVENT, F.coalesce("rating", "_archived").alias("rating"))


def retrain_with_new_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model retrained on the history, the delivered rating lines and the
    archives, with the catalogue as the archives revised it, beside the released
    model: rows each was fitted on, and RMSE on the same val rows.

    Val events inform neither model.  The merged training ratings and the retrained
    model are written; the revised catalogue is that of ``merge_catalogue_updates``.
    """
    data = RatingData(spark, data_dir)
    key = [data._inputs, tables.fingerprint(spark, data_dir, "rating_lines", "rating_archives")]
    catalogue = merge_catalogue_updates(spark, data_dir).select("item_id", "genres")
    val = data.val().select("user_id", "item_id", "rated_at", "genres", "rating")

    def build() -> DataFrame:
        built = build_rating_tables(tables.rating_archives(spark, data_dir), data.titles())
        events = merged_events(upsert_rating_batch(spark, data_dir), spark.read.parquet(f"{built}/ratings.parquet"), val)
        return with_genres(events, catalogue)

    train = session.materialize(spark, "merged_training_ratings", key, build)
    folder = f"{session.work_root(spark)}/retrained_model/{session.table_key('retrained', *key)}"
    if not session.is_complete(spark, folder):
        fit_statistics(train).model(FINAL_LAM_USER, FINAL_LAM_UG).save(folder, fitted_on="all delivered ratings but val")
    released = AdditiveModel.load(spark, data.saved_final_model())
    retrained = AdditiveModel.load(spark, folder)

    def report(name: str, model: AdditiveModel, rows: DataFrame) -> DataFrame:
        return model.transform(rows).agg(F.count("*").alias("n_val"), rmse("rating", "prediction").alias("rmse")) \
            .select(F.lit(name).alias("model"), F.lit(model.n).cast("long").alias("n_train"), "n_val", "rmse")

    return report("released", released, val) \
        .unionByName(report("retrained", retrained, val.drop("genres").join(catalogue, "item_id", "left")))
