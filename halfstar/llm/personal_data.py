"""Personal data in texts, disguised or not, with its place in the source.

Plain e-mail addresses, IP addresses, card and phone numbers are found by their
patterns.  Disguised ones are found after a chain of rewriting steps: look-alike
characters become ASCII, digits that are spelled out become digits, and forms of
"at" and "dot" become ``@`` and ``.``.  Every character of a rewritten text knows
the source characters it stands for, so what is found there is reported as a
span of the source.

No pattern scans a run of characters twice, so time grows with the length of a
text, whatever it holds.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from halfstar.session import send_code

KINDS = ["email", "ip", "card", "phone"]

# A run of characters that may start an address is taken as a whole, with what
# follows it when that completes the address (then the last group is set).
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9]((?:[ -]?[0-9])++)")
_PHONE = re.compile(r"\+([0-9][ ().0-9-]+[0-9])")
_NOT_DIGITS = re.compile("[^0-9]+")


def _is_ip(found: str) -> bool:
    parts = [part.lstrip("0") for part in found.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(found: str) -> bool:
    digits = [int(c) for c in _NOT_DIGITS.sub("", found)] if len(found) < 40 else []
    doubled = sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + doubled) % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= len(_NOT_DIGITS.sub("", found)) <= 15


def plain_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind (its place in ``KINDS``), start and end of what the patterns find."""
    if "@" in text:
        yield from ((0, *m.span()) for m in _EMAIL.finditer(text) if m[1])
    if not _DIGIT.search(text):
        return
    if _BETWEEN_DIGITS.search(text):
        yield from ((1, *m.span()) for m in _IP.finditer(text) if m[1] and _is_ip(m[0]))
    yield from ((2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 14 and _is_card(m[0]))
    if "+" in text:
        yield from ((3, *m.span()) for m in _PHONE.finditer(text) if _is_phone(m[0]))


_DIGIT = re.compile("[0-9]")
_BETWEEN_DIGITS = re.compile(r"[0-9]\.[0-9]")

# Cyrillic and Greek letters that look like Latin ones, with those.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТУХЅІЈаеорсухѕіјһԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονι",
                       "ABEKMHOPCTYXSIJaeopcyxsijhdqwABEZHIKMNOPTYXovi"))
DASHES = "‐‑‒–—−"
INVISIBLE = "­​‌‍⁠﻿"

# Digits spelled out in English, German, French and Spanish, from 0 to 9.
DIGIT_WORDS = [["zero", "null", "zéro", "cero"], ["one", "eins", "un", "une", "uno"], ["two", "zwei", "deux", "dos"],
               ["three", "drei", "trois", "tres"], ["four", "vier", "quatre", "cuatro"], ["five", "fünf", "cinq", "cinco"],
               ["six", "sechs", "seis"], ["seven", "sieben", "sept", "siete"], ["eight", "acht", "huit", "ocho"],
               ["nine", "neun", "neuf", "nueve"]]
_DIGIT_OF = {word: str(digit) for digit, words in enumerate(DIGIT_WORDS) for word in words}
_WORD = rf"(?:{'|'.join(sorted(_DIGIT_OF, key=len, reverse=True))})\b"
_WORDS = re.compile(rf"\b{_WORD}(?:[ -]{_WORD})*", re.I)
_PLUS = re.compile(r"\bplus (?=[0-9])", re.I)

# "At" and "dot" in brackets or between blanks. A bare "at" counts only before a
# host whose dots are disguised too: "meet at example.com" holds no address.
_BRACKETED_AT = r" ?[\[({<] ?(?:at|@|arroba|arobase) ?[\])}>] ?"
_BRACKETED_DOT = r" ?[\[({<] ?(?:dot|\.|punkt|punto|point) ?[\])}>] ?"


def _bare_at(at: str, dot: str) -> str:
    a_dot = rf"(?:{_BRACKETED_DOT}| {dot} )"
    return rf" {at} (?=[a-z0-9-]++(?:{a_dot}[a-z0-9-]++)*{a_dot}[a-z]{{2}})"


_AT = re.compile("|".join([_BRACKETED_AT, " @ ?|@ ", _bare_at("at", "dot"), _bare_at("arroba", "punto"),
                           _bare_at("arobase", "point")]), re.I)
_DOT = re.compile(rf"{_BRACKETED_DOT}|(?<=[a-z0-9]) (?:dot|punto|point) (?=[a-z0-9])", re.I)

_BRACKETED = re.compile(r"[\[({<] ?(?:at|dot|@|\.|arroba|arobase|punkt|punto|point) ?[\])}>]")


def _has_disguising_words(text: str) -> bool:
    """A cheap test that most texts fail: forms of "at" and "dot", or three
    spelled digits in a row."""
    text = text.lower()
    words = text.replace("-", " ").split()
    return not {"dot", "arroba", "arobase"}.isdisjoint(words) or "@ " in text or " @" in text \
        or b"\1\1\1" in bytes(map(_DIGIT_OF.__contains__, words)) or _BRACKETED.search(text) is not None


@cache
def _characters() -> tuple[dict[int, str], set[str]]:
    """ASCII for every character that looks like it (the given look-alikes, and
    all whose compatibility form or decimal value is one ASCII character), and
    the characters that need rewriting."""
    table = {ord(a): b for a, b in LOOK_ALIKES.items()} | dict.fromkeys(map(ord, DASHES), "-")
    for code in range(0x80, 0x20000):  # beyond lie only ideographs and private use
        char = chr(code)
        value = unicodedata.decimal(char, None)
        ascii_form = unicodedata.normalize("NFKC", char) if value is None else str(value)
        if len(ascii_form) == 1 and ascii_form.isascii():
            table[code] = ascii_form
    return table, {*map(chr, table), *INVISIBLE}


class Rewritten:
    """A text in the making, with the part of the source each character stands for."""

    def __init__(self, source: str):
        self.text = source
        self.starts = np.arange(len(source), dtype=np.int32)
        self.ends = self.starts + 1

    def replace(self, pattern: re.Pattern, new: Callable[[re.Match], str]) -> None:
        """Put ``new`` in the place of each match; it stands for the whole match."""
        texts, starts, ends, at = [], [], [], 0
        for match in pattern.finditer(self.text):
            start, end, chars = *match.span(), new(match)
            texts += [self.text[at:start], chars]
            starts += [self.starts[at:start], np.full(len(chars), self.starts[start], np.int32)]
            ends += [self.ends[at:start], np.full(len(chars), self.ends[end - 1], np.int32)]
            at = end
        if texts:
            self.text = "".join([*texts, self.text[at:]])
            self.starts = np.concatenate([*starts, self.starts[at:]])
            self.ends = np.concatenate([*ends, self.ends[at:]])


_INVISIBLE = re.compile(f"[{INVISIBLE}]+")


def disguised_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind, start and end in ``text`` of what the patterns find once it is rewritten."""
    table, look_alike = _characters()
    odd = not text.isascii() and not look_alike.isdisjoint(set(text))
    if not odd and not _has_disguising_words(text):
        return
    new = Rewritten(text)
    if odd:
        new.text = text.translate(table)
        new.replace(_INVISIBLE, lambda _: "")
    new.replace(_WORDS, lambda m: "".join(_DIGIT_OF[w] for w in re.split("[ -]", m[0].lower())))
    new.replace(_PLUS, lambda _: "+")
    new.replace(_AT, lambda _: "@")
    new.replace(_DOT, lambda _: ".")
    for kind, start, end in plain_spans(new.text):
        yield kind, int(new.starts[start]), int(new.ends[end - 1])


def all_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """Start, kind, end and whether it is disguised, of everything found, in order.

    A disguised find that overlaps a plain one of its kind is the same find and
    left out."""
    plain = sorted((start, kind, end, False) for kind, start, end in plain_spans(text))
    taken = {kind: [(start, end) for start, k, end, _ in plain if k == kind] for kind in range(len(KINDS))}
    added = []
    for kind, start, end in disguised_spans(text):
        known = taken[kind]
        at = np.searchsorted([e for _, e in known], start, "right") if known else 0
        if at == len(known) or known[at][0] >= end:
            added.append((start, kind, end, True))
    return sorted(plain + added)


def personal_data(spark: SparkSession, text: Column) -> Column:
    """What each text holds: an array of ``kind``, ``start``, ``end`` (in code
    points, end exclusive) and ``disguised``, by start and then kind as in ``KINDS``.

    Finds of one kind never overlap among the plain ones.  Null and empty texts
    hold nothing; equal texts give equal results, wherever they stand.
    """
    send_code(spark)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,disguised:boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[(KINDS[k], start, end, disguised) for start, k, end, disguised in all_spans(t.as_py() or "")]
                         for t in texts], pa.list_(kind))

    return found(text)
