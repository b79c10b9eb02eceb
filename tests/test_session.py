"""Materialised tables: written once, marked last, reused when complete."""

import os

from halfstar import session


def test_unmarked_attempt_is_ignored_and_nothing_is_overwritten(spark, scratch):
    folder = scratch + "/table"
    spark.range(3).write.parquet(folder + "/data-stopped")      # an attempt without a marker
    assert not session.is_complete(spark, folder)
    data = session.write_table(spark.range(5), folder)
    assert session.read_table(spark, folder).count() == 5
    assert os.path.isdir(folder + "/data-stopped") and data != folder + "/data-stopped"


def test_materialize_builds_once(spark):
    calls = []

    def build():
        calls.append(1)
        return spark.range(4)

    key = ["materialize-once", os.getpid()]
    first = session.materialize(spark, "session_test", key, build).count()
    second = session.materialize(spark, "session_test", key, build).count()
    assert first == second == 4 and len(calls) == 1


def test_literal_rows_keep_types_and_nulls(spark):
    df = session.literal_rows(spark, [(1, None, "a"), (2, 2.5, None)], "k int, v double, s string")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double", "string"]
    assert sorted(df.collect()) == sorted([(1, None, "a"), (2, 2.5, None)])
    assert session.literal_rows(spark, [], "k int").count() == 0
