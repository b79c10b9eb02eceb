"""The best films for each user, without scoring every film for every user.

In the additive model all films of one genre string share a user's cell effect, so a
user's ranking of them is the same for everybody: by film effect.  The catalogue is
sorted once into one list a genre string.  A user's search then looks only at the
heads of the lists, takes the best, and moves on in that list.  Genre strings that the
user has no effect for share one more list, the whole catalogue.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.model import AdditiveModel
from halfstar.session import send_code


class FilmLists:
    """The catalogue by genre string and film effect; ``films`` has ``item_id``,
    ``genres``, ``effect`` and ``n``, the rows behind the effect."""

    def __init__(self, films: DataFrame):
        table = films.select("item_id", "genres", "effect", "n").toArrow()
        self.ids, self.effects, self.n = (table[c].to_numpy() for c in ("item_id", "effect", "n"))
        names = table["genres"].to_pylist()
        self.codes = {name: i for i, name in enumerate(dict.fromkeys(names))}
        self.genre = np.array([self.codes[name] for name in names], np.int64)
        self.place = {int(i): at for at, i in enumerate(self.ids)}
        # Effects equal to 9 decimals tie and go by id.
        ranked = np.lexsort((self.ids, -np.round(self.effects, 9)))
        self.lists = [ranked[self.genre[ranked] == g] for g in range(len(self.codes))] + [ranked]
        self.sorted_effects = [np.sort(self.effects[films]) for films in self.lists]
        self.sorted_n = np.sort(self.n)

    def best(self, cells: dict[int, float], seen: set[int], k: int) -> list[int]:
        """Places of the ``k`` best films that are not ``seen``, by the sum of film effect
        and cell effect (``cells``, by genre code; 0 for others), then by id."""
        heads, found = [], []

        def offer(which: int, at: int) -> None:
            films = self.lists[which]
            while at < len(films) and (films[at] in seen or which == len(self.codes) and self.genre[films[at]] in cells):
                at += 1
            if at < len(films):
                value = round(round(float(self.effects[films[at]]), 9) + cells.get(which, 0.0), 9)
                heapq.heappush(heads, (-value, int(self.ids[films[at]]), which, at))

        for which in [*cells, len(self.codes)]:
            offer(which, 0)
        while heads and len(found) < k:
            _, _, which, at = heapq.heappop(heads)
            found.append(self.lists[which][at])
            offer(which, at + 1)
        return found

    def standing(self, cells: dict[int, float], seen: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For films that the user has not ``seen``, how many others of that kind have a
        higher sum of effects (by more than 1e-9), and how many have more rows."""
        def value(films: np.ndarray) -> np.ndarray:
            return self.effects[films] + np.array([cells.get(g, 0.0) for g in self.genre[films].tolist()])

        def above(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
            return len(values) - np.searchsorted(values, limits, "right")

        limit = value(targets) + 1e-9
        ahead = above(self.sorted_effects[-1], limit) - above(np.sort(value(seen)), limit)
        for genre, effect in cells.items():
            ahead += above(self.sorted_effects[genre], limit - effect) - above(self.sorted_effects[genre], limit)
        return ahead, above(self.sorted_n, self.n[targets]) - above(np.sort(self.n[seen]), self.n[targets])


def film_lists(model: AdditiveModel, titles: DataFrame) -> Broadcast:
    """The catalogue ``titles`` with the film effects of ``model``, 0 where unfitted.

    One entry a film passes through the driver and is broadcast: the catalogue
    doesn't grow with the ratings, and a million films take about 100 MB."""
    spark = titles.sparkSession
    send_code(spark)
    return spark.sparkContext.broadcast(FilmLists(
        titles.select("item_id", "genres").join(model.items, "item_id", "left")
        .select("item_id", "genres", F.coalesce("effect", F.lit(0.0)).alias("effect"),
                F.coalesce("n", F.lit(0)).cast("long").alias("n"))))


def _by_user(model: AdditiveModel, seen: DataFrame) -> DataFrame:
    """A row a user: the films ``seen`` and the cell effects.  Both lists are no longer
    than the catalogue, whatever the number of ratings."""
    cells = model.cells.groupBy("user_id").agg(F.collect_list(F.struct("genres", "effect")).alias("cells"))
    return seen.groupBy("user_id").agg(F.collect_set("item_id").alias("seen")).join(cells, "user_id", "left")


def recommend(model: AdditiveModel, titles: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films of ``titles`` that ``model`` predicts each user of ``seen`` (user_id,
    item_id) to rate highest, without those that the user has seen: ``user_id``,
    ``rank``, ``item_id``, ``title``, ``genres``, ``prediction``."""
    lists = film_lists(model, titles)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        films = lists.value
        for batch in batches:
            rows = []
            for user in batch.to_pylist():
                cells = {films.codes[c["genres"]]: c["effect"] for c in user["cells"] or [] if c["genres"] in films.codes}
                seen = {films.place[i] for i in user["seen"] if i in films.place}
                rows += [(user["user_id"], rank, int(films.ids[at]), float(films.effects[at]), cells.get(int(films.genre[at]), 0.0))
                         for rank, at in enumerate(films.best(cells, seen, k), 1)]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["user_id", "rank", "item_id", "b_item", "b_ug"])

    found = _by_user(model, seen).mapInArrow(search, "user_id long, rank long, item_id long, b_item double, b_ug double")
    b_user = model.users.select("user_id", F.col("effect").alias("b_user"))
    return found.join(b_user, "user_id", "left").join(titles.select("item_id", "title", "genres"), "item_id") \
        .select("user_id", F.col("rank").cast("int"), "item_id", "title", "genres",
                (F.lit(model.mu) + F.col("b_item") + F.coalesce("b_user", F.lit(0.0)) + F.col("b_ug")).alias("prediction"))


def standings(model: AdditiveModel, titles: DataFrame, seen: DataFrame, chosen: DataFrame) -> DataFrame:
    """Where films that users chose stand among all that ``recommend`` could have named.

    ``chosen`` (user_id, item_id) are looked up among the films of ``titles`` that the
    user has not ``seen``; others are left out.  Returns per user and film
    ``n_candidates``, ``n_ahead`` with a higher prediction and ``n_more_rated``.
    """
    lists = film_lists(model, titles)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        films = lists.value
        for batch in batches:
            for user in batch.to_pylist():
                cells = {films.codes[c["genres"]]: c["effect"] for c in user["cells"] or [] if c["genres"] in films.codes}
                seen = {films.place[i] for i in user["seen"] or [] if i in films.place}
                targets = np.array([films.place[i] for i in user["chosen"] if i in films.place and films.place[i] not in seen], np.int64)
                ahead, more = films.standing(cells, np.array(sorted(seen), np.int64), targets)
                yield pa.record_batch([pa.array(np.full(len(targets), x, np.int64)) for x in (user["user_id"], len(films.ids) - len(seen))]
                                      + [pa.array(films.ids[targets]), pa.array(ahead), pa.array(more)],
                                      names=["user_id", "n_candidates", "item_id", "n_ahead", "n_more_rated"])

    wanted = chosen.groupBy("user_id").agg(F.collect_set("item_id").alias("chosen"))
    return wanted.join(_by_user(model, seen), "user_id", "left") \
        .mapInArrow(search, "user_id long, n_candidates long, item_id long, n_ahead long, n_more_rated long")
