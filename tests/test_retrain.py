"""Retraining on new deliveries: what is held out stays out, whatever delivers it."""

from conftest import data_dir
from halfstar import session
from halfstar.operators.cleaning import with_genres
from halfstar.plans.retrain import merged_events, retrain_with_new_data


def test_held_out_events_are_barred_from_every_source(spark):
    def events(rows):
        return spark.createDataFrame(rows, "user_id long, item_id long, t string, rating double") \
            .selectExpr("user_id", "item_id", "CAST(t AS TIMESTAMP) AS rated_at", "rating")

    history = events([(1, 1, "2024-01-01", 4.0), (1, 2, "2024-01-01", 3.0), (2, 1, "2024-01-01", 2.0)])
    archived = events([(1, 1, "2024-01-01", 1.0), (3, 3, "2024-01-02", 5.0), (4, 4, "2024-01-02", 5.0)])
    held_out = events([(1, 2, "2024-01-01", 3.0), (4, 4, "2024-01-02", 1.0)])
    got = {(r.user_id, r.item_id, r.rating) for r in merged_events(history, archived, held_out).collect()}
    assert got == {(1, 1, 4.0), (2, 1, 2.0), (3, 3, 5.0)}


def test_both_models_are_measured_on_the_same_rows(spark):
    rows = {r.model: r for r in retrain_with_new_data(spark, data_dir("sf0.001")).collect()}
    assert rows["retrained"].n_train > rows["released"].n_train and rows["retrained"].n_val == rows["released"].n_val
    assert all(0.5 < r.rmse < 1.5 for r in rows.values())


def test_the_history_is_read_once_to_merge_it(spark):
    history = spark.range(7).selectExpr("id AS user_id", "id AS item_id", "TIMESTAMP '2024-01-01' AS rated_at", "3.0D AS rating")
    archived, held_out = (spark.range(n).selectExpr("id + 4 AS user_id", "id + 4 AS item_id", "TIMESTAMP '2024-01-01' AS rated_at",
                                                    "5.0D AS rating") for n in (5, 2))
    merged = merged_events(history, archived, held_out)
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 7,") == 1
    assert sorted((r.user_id, r.rating) for r in merged.collect()) == [(0, 3.0), (1, 3.0), (2, 3.0), (3, 3.0), (6, 3.0), (7, 5.0), (8, 5.0)]


def test_genres_are_the_same_from_a_catalogue_too_large_to_send(spark, monkeypatch):
    catalogue = session.stored(spark.createDataFrame([(1, "Drama"), (2, None), (3, "Comedy|Drama"), (4, "Drama")],
                                                     "item_id long, genres string"), "catalogue")
    rows = spark.createDataFrame([(10, 1), (11, 2), (12, 3), (13, 9), (14, 4), (15, 1)], "rating_id long, item_id long")
    monkeypatch.setattr(session, "TEXT_LOOKUP_ROWS", 3)
    assert {r.rating_id: r.genres for r in with_genres(rows, catalogue).collect()} \
        == {10: "Drama", 11: None, 12: "Comedy|Drama", 13: None, 14: "Drama", 15: "Drama"}
