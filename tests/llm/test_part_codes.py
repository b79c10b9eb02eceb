"""Vector codes against a search of all entries with Python's integers."""

import math

import numpy as np
from pyspark.sql import functions as F

from halfstar.llm import jobs
from halfstar.llm.part_codes import learn_codebooks, nearest


def _brute(vectors, parts, entries, rounds):
    """Codebooks, codes and errors of ``vectors``, an id's vector each."""
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [[math.floor(256 * x) for x in v[p * width:(p + 1) * width]] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def code(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut.values():
                groups.setdefault(code(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else entry for k, entry in enumerate(book)]
    coded = {i: [code(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return books, {i: bytes(k for _, k in c) for i, c in coded.items()}, {i: sum(d for d, _ in c) for i, c in coded.items()}


def test_codes_match_a_search_of_all_entries(spark):
    draw = np.random.default_rng(3)
    vectors = {int(i): v for i, v in zip(draw.permutation(400), np.round(draw.normal(size=(400, 12)), 1).tolist())}
    vectors |= {i + 1000: vectors[i] for i in range(40)}  # repeated vectors, so that distances tie
    odd = [(-1, None), (-2, []), (-3, [None] + [1.0] * 11), (-4, [float("nan")] * 12), (-5, [float("inf")] + [0.0] * 11),
           (-7, [1e30] * 12)]
    rows = spark.createDataFrame([*vectors.items(), *odd, (500, [1.0])], "vec_id long, embedding array<double>").repartition(7)
    books = learn_codebooks(rows, parts=4, entries=20)
    entries, codes, errors = _brute(vectors, 4, 20, 2)
    assert books.entries.tolist() == entries
    got = rows.select("vec_id", "embedding", books.encode(F.col("embedding")).alias("c")) \
        .select("vec_id", "c", books.decode(F.col("c.code")).alias("decoded")).collect()
    assert {r.vec_id: bytes(r.c.code) for r in got if r.c} == codes
    assert {r.vec_id: r.c.error for r in got if r.c} == errors
    one = next(r for r in got if r.vec_id == 7)
    assert one.decoded == [x / 256 for p, k in enumerate(codes[7]) for x in entries[p][k]]
    assert next(r for r in got if r.vec_id == -3).decoded is None


def test_search_reaches_entries_exactly_at_the_bound():
    # The first entry is as near as the second, and its sum is as far off as can be.
    parts, books = np.array([[[0, 0]]]), np.array([[[2, 2], [-2, 2], [9, 9]]])
    assert [x.tolist() for x in nearest(parts, books)] == [[[0]], [[8]]]


def test_tables_with_few_odd_or_no_vectors(spark):
    rows = [(None, [1.0, 2.0]), (3, [0.5, 0.25]), (3, [0.5, 0.0]), (3, [0.5, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS id", "2 AS vector")
    books = learn_codebooks(table, parts=3, rounds=0)  # a length that three parts don't divide
    assert books.entries.tolist() == [[[128]], [[0]], [[0]]]
    assert table.select(books.encode(F.col("embedding")).alias("c")).where("c.code IS NOT NULL").count() == 4
    empty = table.where("vec_id < 0")
    assert empty.select(learn_codebooks(empty).encode(F.col("embedding"))).count() == 0
    unknown = table.where("vec_id IS NULL")
    assert unknown.select(learn_codebooks(unknown).encode(F.col("embedding")).alias("c")).first().c is None


def test_errors_add_up_by_label(spark, scratch):
    rows = [(i, [i / 7, -i / 3, i / 5, 1.0] * 4, None if i % 3 == 0 else i % 3) for i in range(100)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    got, sums = jobs.vector_codes(spark, scratch).collect(), {}
    for r in got:
        sums[r.vec_id % 3] = sums.get(r.vec_id % 3, 0) + r.error
    assert len(got) == 100 and all(r.label_error == sums[r.vec_id % 3] for r in got) and all(len(r.code) == 32 for r in got)
