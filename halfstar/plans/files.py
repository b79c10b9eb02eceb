"""Saving the labelled, enriched splits and resuming from the saved files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar import session
from halfstar.plans.data import RatingData
from halfstar.plans.sql_parts import HOLDOUT_CTE
from halfstar.sources.split_files import load_splits, save_splits


def resume_from_saved_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled dev and val sets, read back from saved files only.

    The first run draws the split, enriches it with the catalogue and writes
    the files; a rerun that finds complete files reads them and draws nothing.
    """
    data = RatingData(spark, data_dir)
    folder = f"{session.work_root(spark)}/saved_splits/{session.table_key('saved', *data._inputs)}"
    if not session.is_complete(spark, folder):
        labels = data.holdout().select("rating_id", "split")
        rows = data.enriched().join(labels, "rating_id")
        save_splits(rows, folder)
    return load_splits(spark, folder)


RESUME_FROM_SAVED_SPLITS_SQL = "WITH " + HOLDOUT_CTE + """
SELECT rating_id, user_id, item_id, rating, rated_at, title, genres, split FROM holdout
"""
