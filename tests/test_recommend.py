"""Best films and similar films against scoring everything, on made-up ratings."""

import math
import random
import time
from collections import defaultdict

import pytest

from conftest import data_dir
from halfstar.operators.model import fit_statistics
from halfstar.operators.recommend import recommend, standings
from halfstar.sources import tables


@pytest.fixture(scope="module")
def history(spark):
    """Ratings of 30 films; user 0 rated all but one, and film 99 has no title."""
    draw = random.Random(4)
    genres = {i: [None, "", "Drama", "Comedy|Drama", "Action"][i % 5] for i in range(1, 31)}
    rows = {(0, i): draw.choice([1.0, 4.0, 5.0]) for i in range(1, 30)} | {(7, 99): 3.0}
    for user in range(1, 25):
        rows |= {(user, i): draw.choice([2.0, 3.0, 4.5]) for i in draw.sample(range(1, 28), draw.randrange(1, 12))}
    table = spark.createDataFrame([(u, i, genres.get(i), r) for (u, i), r in rows.items()],
                                  "user_id long, item_id long, genres string, rating double")
    titles = spark.createDataFrame([(i, f"Film {i}", g) for i, g in genres.items()], tables.TITLES_SCHEMA)
    return rows, genres, table, titles


def _scores(model, genres):
    items, users = ({r[0]: r.effect for r in t.collect()} for t in (model.items, model.users))
    cells = {(r.user_id, r.genres): r.effect for r in model.cells.collect()}
    return {(u, i): model.mu + items.get(i, 0) + users[u] + cells.get((u, g), 0) for u in users for i, g in genres.items()}


def test_recommendations_match_scoring_every_film(spark, history):
    rows, genres, table, titles = history
    model = fit_statistics(table).model(5, 5)
    scores = _scores(model, genres)
    got = recommend(model, titles, table, k=4).orderBy("user_id", "rank").collect()
    want = []
    for user in sorted({u for u, _ in rows}):
        left = sorted((-round(scores[user, i], 9), i) for i in genres if (user, i) not in rows)
        want += [(user, rank, i) for rank, (_, i) in enumerate(left[:4], 1)]
    assert [(r.user_id, r.rank, r.item_id) for r in got] == want
    assert all(math.isclose(r.prediction, scores[r.user_id, r.item_id]) and r.genres == genres[r.item_id] for r in got)
    assert sum(r.user_id == 0 for r in got) == 1
    assert recommend(model, titles.where("item_id < 0"), table).count() == 0


def test_standings_match_scoring_every_film(spark, history):
    rows, genres, table, titles = history
    model = fit_statistics(table).model(5, 5)
    scores = _scores(model, genres)
    count = defaultdict(int)
    for _, i in rows:
        count[i] += 1
    chosen = [(0, 30), (3, 30), (3, 29), (3, 98), *list(rows)[:3]]  # films that were seen or have no title are left out
    got = standings(model, titles, table, spark.createDataFrame(chosen, "user_id long, item_id long")).collect()
    want = set()
    for user, film in chosen[:3]:
        left = [i for i in genres if (user, i) not in rows]
        if film in left:
            want.add((user, film, len(left), sum(scores[user, i] > scores[user, film] + 1e-9 for i in left),
                      sum(count[i] > count[film] for i in left)))
    assert {(r.user_id, r.item_id, r.n_candidates, r.n_ahead, r.n_more_rated) for r in got} == want
