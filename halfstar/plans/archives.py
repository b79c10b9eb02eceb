"""Jobs over zip archives of exported drops: the member scan, rating and
catalogue parsing with quarantine, and the catalogue upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar import session
from halfstar.sources import archives as arc
from halfstar.sources import rating_lines as rl
from halfstar.sources import tables


def _key(spark: SparkSession, data_dir: str) -> list:
    return [data_dir, tables.fingerprint(spark, data_dir, "rating_archives")]


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scan of every archive, written once: members, lines and errors."""
    src = tables.rating_archives(spark, data_dir)
    return session.materialize(spark, "archive_scan", _key(spark, data_dir),
                               lambda: arc.scan_archives(src))


def archive_member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every member of every readable archive."""
    return arc.member_lines(archive_scan(spark, data_dir))


def parse_archive_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows parsed from each readable archive's ``movies.dat``."""
    scan = archive_scan(spark, data_dir)
    return arc.parse_title_lines(arc.chosen_member_lines(scan, "movies.dat"))


def archive_quarantine(scan: DataFrame, parsed: DataFrame) -> DataFrame:
    """Unreadable archives and members, archives without a readable
    ``ratings.dat`` (whole), and rating lines that do not parse: ``archive_name, line_no, line, reason``."""
    bad = scan.where(F.col("kind") == "error").select(
        "archive_name", F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("string").alias("line"),
        F.when(F.col("member").isNull(), F.concat(F.lit("unreadable_archive: "), "error"))
        .otherwise(F.concat(F.lit("unreadable_member "), "member", F.lit(": "), "error")).alias("reason"))
    missing = arc.archives_without(scan, "ratings.dat").select(
        "archive_name", F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("string").alias("line"), F.lit("no_ratings_member").alias("reason"))
    lines = rl.quarantined_rows(parsed, "archive_name", "line_no")
    return bad.unionByName(missing).unionByName(lines)


def archive_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable archives, archives without a ratings member and archive
    rating lines that do not parse, with the reason for each."""
    scan = archive_scan(spark, data_dir)
    parsed = rl.parse_lines(arc.chosen_member_lines(scan, "ratings.dat"), "archive_name", "line_no")
    return archive_quarantine(scan, parsed)


def ingest_rating_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings parsed from every readable archive's ``ratings.dat``.

    Written alongside: the parsed ratings, the ``movies.dat`` catalogue rows
    and the quarantine of unreadable archives and bad lines.
    """
    key = _key(spark, data_dir)
    scan = archive_scan(spark, data_dir)
    parsed = rl.parse_lines(arc.chosen_member_lines(scan, "ratings.dat"), "archive_name", "line_no")
    session.materialize(spark, "archive_titles", key,
                        lambda: arc.parse_title_lines(arc.chosen_member_lines(scan, "movies.dat")))
    session.materialize(spark, "archive_quarantine", key, lambda: archive_quarantine(scan, parsed))
    return session.materialize(spark, "archive_ratings", key,
                               lambda: rl.parsed_rows(parsed, "archive_name", "line_no"))


def merge_catalogue(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``catalogue`` (item_id, title, genres) with ``updates``
    (archive_name, received_at, line_no, item_id, title, genres).

    Per film the update of the latest archive wins (ties: greater
    archive_name, then greater line_no), found by one partial aggregate;
    then one full outer join on ``item_id``.  Applying the same updates to
    the result again changes nothing.
    """
    win = (updates.where(F.col("item_id").isNotNull()).groupBy("item_id")
           .agg(F.max(F.struct("received_at", "archive_name", "line_no", "title", "genres")).alias("u")))
    cat = catalogue.select("item_id", F.col("title").alias("_t"), F.col("genres").alias("_g"))
    j = cat.join(win, "item_id", "full")
    upd = F.col("u").isNotNull()
    return j.select("item_id",
                    F.when(upd, F.col("u.title")).otherwise(F.col("_t")).alias("title"),
                    F.when(upd, F.col("u.genres")).otherwise(F.col("_g")).alias("genres"),
                    F.when(upd, "update").otherwise("catalogue").alias("source"),
                    F.when(upd, F.col("u.archive_name")).alias("updated_from"))


def merge_catalogue_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue upserted with the archives' film rows; written as a table."""
    received = tables.rating_archives(spark, data_dir).select("archive_name", "received_at")
    updates = parse_archive_titles(spark, data_dir).join(received, "archive_name")
    merged = merge_catalogue(tables.titles(spark, data_dir), updates)
    key = _key(spark, data_dir) + [tables.fingerprint(spark, data_dir, "titles")]
    return session.materialize(spark, "merged_catalogue", key, lambda: merged)
