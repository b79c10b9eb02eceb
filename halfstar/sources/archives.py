"""Scan of zip archives of exported rating drops.

A zip file cannot be split, so each archive is read by one Python worker
through ``mapInPandas`` (Arrow batches in and out); everything after the scan -
parsing, quarantine, joins - is JVM-side.  Members are read in pieces, so memory
stays bounded by the compressed archive plus one batch of lines.

Scan output, one row per:

* ``kind = 'archive'``: an archive that opens, with or without members;
* ``kind = 'member'``: a file member that reads without error (``line_no`` 0);
* ``kind = 'line'``: a line of such a member, decoded as UTF-8 with invalid bytes
  replaced by U+FFFD, split at each line feed (a carriage return stays in
  the line; the empty piece after a final line feed is not a line);
* ``kind = 'error'``: an archive that cannot be opened (``member`` null) or a
  damaged member, with the error text.  A damaged member gives no lines and
  spoils no other member.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCAN_SCHEMA = ("archive_name string, kind string, member string, line_no long, "
               "line string, error string")
BATCH_ROWS = 50_000


def make_scanner(batch_rows: int = BATCH_ROWS):
    """The per-partition scan function for ``mapInPandas``.

    Built as a closure so that Spark ships it by value: Python workers need
    only the standard library and pandas, not this package.
    """
    def fault(name: str, member: str | None, exc: Exception) -> tuple:
        return (name, "error", member, None, None, f"{type(exc).__name__}: {exc}")

    def archive_rows(name: str, content: bytes) -> Iterator[tuple]:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except Exception as exc:  # an archive that doesn't open is quarantined whole
            yield fault(name, None, exc)
            return
        yield (name, "archive", None, None, None, None)
        for info in archive.infolist():
            if info.is_dir():
                continue
            try:  # the checksum is known at the member's end: read it through before any line goes out
                with archive.open(info) as member:
                    while member.read(1 << 20):
                        pass
            except Exception as exc:
                yield fault(name, info.filename, exc)
                continue
            yield (name, "member", info.filename, 0, None, None)
            with archive.open(info) as member:
                for i, line in enumerate(member, start=1):  # binary files split at line feeds only
                    yield (name, "line", info.filename, i, line.removesuffix(b"\n").decode("utf-8", errors="replace"), None)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["archive_name", "kind", "member", "line_no", "line", "error"]
        buf: list[tuple] = []
        for pdf in batches:
            for name, content in zip(pdf["archive_name"], pdf["content"]):
                for row in archive_rows(name, bytes(content)):
                    buf.append(row)
                    if len(buf) >= batch_rows:
                        yield pd.DataFrame(buf, columns=cols)
                        buf = []
        if buf:
            yield pd.DataFrame(buf, columns=cols)

    return scan


def scan_archives(archives: DataFrame) -> DataFrame:
    """Members, lines and errors of every archive in ``archives``
    (``archive_name``, ``content``).  The result depends only on each
    archive's bytes, not on how archives are grouped into tasks."""
    return archives.select("archive_name", "content").mapInPandas(make_scanner(), SCAN_SCHEMA)


def member_lines(scan: DataFrame) -> DataFrame:
    """``archive_name, member, line_no, line`` of every readable archive."""
    return scan.where(F.col("kind") == "line").select("archive_name", "member", "line_no", "line")


def chosen_member_lines(scan: DataFrame, suffix: str) -> DataFrame:
    """Lines of each archive's member whose path ends with ``suffix`` (the
    smallest such path when there are several)."""
    members = (scan.where((F.col("kind") == "member") & F.col("member").endswith(suffix))
               .groupBy("archive_name").agg(F.min("member").alias("member")))
    return member_lines(scan).join(members, ["archive_name", "member"], "left_semi")


def archives_without(scan: DataFrame, suffix: str) -> DataFrame:
    """Archives that open but have no readable member whose path ends with ``suffix``."""
    readable = scan.where(F.col("kind").isin("archive", "member")).groupBy("archive_name").agg(
        F.max(F.coalesce(F.col("member").endswith(suffix), F.lit(False))).alias("has"))
    return readable.where(~F.col("has")).select("archive_name")


def parse_title_lines(lines: DataFrame) -> DataFrame:
    """Catalogue rows from ``item_id::title::genres`` lines.

    One trailing carriage return is dropped and empty lines are skipped.  The
    line is split at its first two ``::``; the rest of the line, further
    ``::`` included, is the genres; a missing piece is the empty string.  A
    non-numeric id gives a null ``item_id`` and the row is kept; title and
    genres keep their text unchanged.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    parts = F.split(text, "::", 3)

    def piece(i):
        return F.coalesce(F.try_element_at(parts, F.lit(i)), F.lit(""))
    id_text = piece(1)
    return (lines.withColumn("_text", text).where(F.col("_text") != "")
            .select("archive_name", "line_no",
                    F.when(id_text.rlike(r"^[+-]?[0-9]+\z"), id_text.try_cast("long")).alias("item_id"),
                    piece(2).alias("title"), piece(3).alias("genres")))
