"""Near-duplicate vectors found by counting collisions on random projections.

Vectors of one label are sorted along many random directions.  Two vectors
collide on a direction when one lies in a window centred on the other; vectors
that are close in angle collide on nearly all directions, others on a few.  Pairs
whose collision count reaches a threshold calibrated for the target recall are
verified by their cosine.

To keep the work below all pairs, some projections are first cut into cells, and
only vectors that share a combination of cells are sorted and counted together.
The number of projections combined grows with the logarithm of the input, and
enough combinations are drawn to keep the recall.  Groups connected that way are
then compared exactly, in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common import stored
from halfstar.llm.links import components, links_within
from halfstar.session import send_code

DIRECTIONS = 24       # on which collisions are counted
CELL, WINDOW = 8, 2   # in standard deviations of the distance of a pair at the threshold


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def collision_threshold(recall: float) -> int:
    """The largest count that a pair at the threshold still reaches with
    probability ``recall``: collisions are independent draws."""
    p, total = math.erf(WINDOW / math.sqrt(2)), 0.0
    for count in range(DIRECTIONS, 0, -1):
        total += math.comb(DIRECTIONS, count) * p ** count * (1 - p) ** (DIRECTIONS - count)
        if total >= recall:
            return count
    return 1


def cell_plan(rows: int, spread: float, recall: float) -> tuple[int, int]:
    """How many projections to combine, and how many combinations to draw."""
    width = CELL * spread
    stay = 1 - spread * math.sqrt(2 / math.pi) / width   # a pair at the threshold shares a cell
    draws = np.abs(np.random.default_rng(1).normal(0, math.sqrt(2), 20_000))
    chance = float(np.clip(1 - draws / width, 0, 1).mean())  # two unrelated vectors do
    combined = max(4, math.ceil(math.log(max(rows, 2)) / -math.log(chance)))
    return combined, math.ceil(math.log(1 - recall) / math.log(1 - stay ** combined))


def near_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.98, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links between vectors of equal label with a cosine of ``cosine`` or more.

    Returns one row per input row: ``id``, ``n_links`` and ``component``, the
    smallest id reachable over links.  Vectors that are null, zero, or hold null
    or non-finite entries, and those with a null label, link with nothing.
    Vectors of different length never link.
    """
    send_code(vectors.sparkSession)
    spread = math.sqrt(2 - 2 * cosine)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    # Adding 0.0 turns a negative zero into zero, so that equal vectors are equal keys.
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()) \
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
               & F.exists("vector", lambda x: x != 0)) \
        .withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    members = usable.select("id", F.xxhash64("label", "vector").alias("h1"), F.xxhash64(F.lit(1), "label", "vector").alias("h2"))
    classes = stored(members.groupBy("h1", "h2").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "vector-classes")
    reps = stored(usable.join(classes.select(F.col("rep").alias("id"), "copies"), "id").dropDuplicates(["id"]), "vectors")
    combined, combinations = cell_plan(reps.count(), spread, recall)
    enough = collision_threshold(0.999)

    @F.arrow_udf("struct<cells:array<long>,content:binary>")
    def cells(column: pa.Array) -> pa.Array:
        keys, contents = [], []
        plans: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for values in column:
            vector = values.values.to_numpy()
            if len(vector) not in plans:
                draw = np.random.default_rng(5)
                plans[len(vector)] = (draw.normal(size=(len(vector), combined * combinations)),
                                      draw.uniform(0, CELL * spread, combined * combinations))
            directions, shifts = plans[len(vector)]
            vector = vector / np.abs(vector).max()
            vector = vector / np.linalg.norm(vector)
            cell = np.floor((vector @ directions + shifts) / (CELL * spread)).astype(np.int64).reshape(combinations, combined)
            key = np.arange(combinations, dtype=np.int64)
            for part in cell.T:
                key = (key ^ part) * np.int64(0x1000001B3) + np.int64(0x9E3779B9)
            keys.append(key)
            contents.append(vector.tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(keys, pa.list_(pa.int64())), pa.array(contents, pa.binary())], ["cells", "content"])

    def colliding(contents: list[bytes]) -> np.ndarray:
        vectors = np.frombuffer(b"".join(contents), np.float64).reshape(len(contents), -1)
        places = vectors @ np.random.default_rng(6).normal(size=(vectors.shape[1], DIRECTIONS))
        counts = np.zeros((len(vectors), len(vectors)), np.int8)
        for along in places.T:
            order = np.argsort(along)
            low = np.searchsorted(along[order], along - WINDOW * spread)
            high = np.searchsorted(along[order], along + WINDOW * spread)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            counts += (rank >= low[:, None]) & (rank < high[:, None])
        return (counts >= enough) & (vectors @ vectors.T >= cosine - 1e-9)

    def exact(contents: list[bytes]) -> np.ndarray:
        vectors = np.frombuffer(b"".join(contents), np.float64).reshape(len(contents), -1)
        return vectors @ vectors.T >= cosine

    placed = stored(reps.select("id", "label", "copies", F.size("vector").alias("length"), cells(F.col("vector")).alias("p"))
                    .select("id", "label", "copies", "length", "p.*"), "vector-cells")
    keyed = placed.select("id", F.explode("cells").alias("cell"), "label", "length") \
        .select("id", F.xxhash64("label", "length", "cell").alias("group"))
    shared = keyed.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    pairs = links_within(keyed.join(shared, "group", "left_semi").join(placed.select("id", "copies", "content"), "id"), colliding)
    grouped = components(pairs.select(F.col("id").alias("a"), F.col("nearest").alias("b")))
    linked = stored(links_within(placed.join(grouped, "id").select(
        F.col("component").alias("group"), "id", "copies", "content"), exact), "vector-links")
    joined = components(linked.select(F.col("id").alias("a"), F.col("nearest").alias("b")))
    by_class = classes.join(linked.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links")), "rep", "left") \
        .join(joined.withColumnRenamed("id", "rep"), "rep", "left") \
        .select("h1", "h2", F.coalesce("component", "rep").alias("component"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = members.join(by_class, ["h1", "h2"]).select("id", "component", "n_links").dropDuplicates(["id"])
    return rows.select("id").join(found, "id", "left") \
        .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))
