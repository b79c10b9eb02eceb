"""Order statistics and pair counts against sorting and against all pairs."""

import itertools
import math
import random

from pyspark.sql import functions as F

from halfstar.operators.ranks import BINS, ordered_pairs, smallest


def test_smallest_value_of_a_rank(spark):
    draw = random.Random(1)
    groups = {"big": [round(draw.random() * 3, 3) for _ in range(2000)], "close": [0.5 + i / BINS / 50 for i in range(40)], "one": [1.5]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    got = {r.g: (r.m, r.v) for r in smallest(rows, "g", "v", F.ceil((F.col("m") + 1) * 0.9)).collect()}
    ranks = {g: math.ceil((len(v) + 1) * 0.9) for g, v in groups.items()}
    assert got == {g: (len(v), sorted(v)[ranks[g] - 1] if ranks[g] <= len(v) else None) for g, v in groups.items()}


def test_agreement_matches_all_pairs(spark):
    draw = random.Random(2)
    stars, rows = [1.0, 2.0, 3.5], []
    for user, n, digits in ((0, 400, 1), (1, 60, 12), (2, 5, 2), (3, 1, 2)):  # one digit makes many ties
        rows += [(user, draw.choice(stars), round(3 + draw.gauss(0, 1), digits)) for _ in range(n)]
    rows += [(4, 2.0, 1.0), (4, 2.0, 3.0), (5, 1.0, 1 / 3), (5, 2.0, 1 / 3 + 1e-13)]

    def brute(sign):
        found = {}
        for user, own in itertools.groupby(rows, lambda r: r[0]):
            own = [(a, sign * round(p, 9)) for _, a, p in own]
            scores = [0.5 if p == q else float((p > q) == (a > b)) for (a, p), (b, q) in itertools.combinations(own, 2) if a != b]
            found[user] = (len(own), len(scores), sum(scores) / len(scores) if scores else None)
        return found

    table = spark.createDataFrame(rows, "u long, a double, p double")
    for sign in (1, -1):
        got = ordered_pairs(table.withColumn("p", F.col("p") * sign), "u", "a", "p", stars).collect()
        want = brute(sign)
        assert {r.u: (r.n, r.n_pairs) for r in got} == {u: w[:2] for u, w in want.items()}
        assert all((r.agreement is None and want[r.u][2] is None) or abs(r.agreement - want[r.u][2]) < 1e-12 for r in got)
    assert ordered_pairs(table.where("u < 0"), "u", "a", "p", stars).count() == 0
