"""Personal data against the patterns in their plain form, and disguised data.

All addresses and numbers here are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from halfstar.llm.personal_data import KINDS, all_spans, personal_data, plain_spans

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    odd = [int(d) for d in digits[::-1]]
    return sum(odd[::2]) + sum(sum(divmod(2 * d, 10)) for d in odd[1::2])


def _valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 14 <= len(digits) <= 19 and _luhn(digits) % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]


def test_plain_spans_match_the_patterns():
    draw = random.Random(1)
    pieces = ["a", "b.", "@", ".", "-", "+", " ", "(", "1", "25", "256", "0", "4111 1111-1111 1111", "+1 555", "é", "x@y.z", "10.0.0.1"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randrange(25)))
        want = [(k, *m.span()) for k, kind in enumerate(KINDS) for m in re.finditer(PATTERNS[kind], text) if _valid(kind, m[0])]
        assert sorted(plain_spans(text)) == want, text


@pytest.mark.parametrize("text,found", [
    ("mail jane (at) example (dot) com now", "jane (at) example (dot) com"),
    ("mail jane at example dot com now", "jane at example dot com"),
    ("juan arroba correo punto es", "juan arroba correo punto es"),
    ("look: ｊane＠exаmple．com!", "ｊane＠exаmple．com"),
    ("card 4111​1111 1111 1111.", "4111​1111 1111 1111"),
    ("call plus four nine one five one two three four five six seven eight ok",
     "plus four nine one five one two three four five six seven eight"),
    ("host one nine two dot one six eight dot zero dot one up", "one nine two dot one six eight dot zero dot one"),
])
def test_disguised_data_is_found_at_its_place_in_the_source(text, found):
    assert [(text[start:end], disguised) for start, _, end, disguised in all_spans(text)] == [(found, True)]


@pytest.mark.parametrize("text", ["Look at example.com", "look at this point and that", "one two three go", "See (at) once. [.]",
                                  "Он сказал: да.", "the dot at the end dot", "", " ", "@ @ @"])
def test_ordinary_text_is_left_alone(text):
    assert all_spans(text) == []


def test_a_plain_find_is_not_reported_again():
    text = "x@example.com [dot] +1 (555) 010-0199 five"
    assert [(KINDS[k], text[a:b], d) for a, k, b, d in all_spans(text)] == [
        ("email", "x@example.com", False), ("phone", "+1 (555) 010-0199", False)]


def test_column_handles_null_empty_and_very_long_texts(spark):
    rows = [(1, None), (1, None), (2, ""), (None, "a@b.c"), (3, "1." * 300_000), (4, "a" * 1_000_000 + "@b.c"), (5, "(at " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS found", "2 AS kind")
    got = docs.select("doc_id", F.char_length("text").alias("n"), personal_data(spark, F.col("text")).alias("spans")).collect()
    spans = {(r.doc_id, r.n): [(s.kind, s.start, s.end, s.disguised) for s in r.spans] for r in got}
    assert len(got) == 7 and spans[1, None] == spans[2, 0] == spans[5, 800_000] == []
    assert spans[None, 5] == [("email", 0, 5, False)] and spans[4, 1_000_004] == [("email", 0, 1_000_004, False)]
    assert len(spans[3, 600_000]) == 75_000
    assert docs.where("doc_id < 0").select(personal_data(spark, F.col("text"))).count() == 0
