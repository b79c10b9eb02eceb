"""Jobs over delivered rating files: ingest with quarantine, per-file
faults, the upsert into the rating history and batch scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar import session
from halfstar.plans.data import RatingData
from halfstar.plans.sql_parts import HOLDOUT_CTE, USABLE_CTE, model_cte
from halfstar.sources import rating_lines as rl
from halfstar.sources import tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.rating_lines(spark, data_dir)


def ingested_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rating lines with their parse, written once as one table
    partitioned by ``outcome`` ('parsed' or 'quarantined'): a single scan
    and a single write produce both the rating table and the quarantine."""
    key = [data_dir, tables.fingerprint(spark, data_dir, "rating_lines")]

    def build():
        parsed = rl.parse_lines(_lines(spark, data_dir), "file_name", "line_no")
        return parsed.withColumn(
            "outcome", F.when(F.col("reason").isNull(), "parsed").otherwise("quarantined"))

    folder = f"{session.work_root(spark)}/ingest_rating_lines/{session.table_key('lines', *key)}"
    if not session.is_complete(spark, folder):
        session.write_table(build(), folder, partition_by=["outcome"], note="rating lines")
    return session.read_table(spark, folder)


def ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows parsed from the raw lines; every other line is
    written to the quarantine with a reason."""
    t = ingested_lines(spark, data_dir)
    return rl.parsed_rows(t.where(F.col("outcome") == "parsed"), "file_name", "line_no")


def rating_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating line that does not parse: ``file_name, line_no, line, reason``."""
    t = ingested_lines(spark, data_dir)
    return rl.quarantined_rows(t.where(F.col("outcome") == "quarantined"), "file_name", "line_no")


# Reference parse of the rating lines (DuckDB).
PARSE_LINES_CTE = r"""
lines_clean AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM rating_lines
),
lines_split AS (
  SELECT *, string_split(text, '::') AS f FROM lines_clean
),
lines_fields AS (
  SELECT file_name, line_no, line, text, len(f) AS nf,
         trim(f[1], ' ') AS f1, trim(f[2], ' ') AS f2, trim(f[3], ' ') AS f3, trim(f[4], ' ') AS f4
  FROM lines_split
),
lines_parsed AS (
  SELECT file_name, line_no, line,
         CASE WHEN nf = 4 AND regexp_matches(f1, '^[+-]?[0-9]+$') THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
         CASE WHEN nf = 4 AND regexp_matches(f2, '^[+-]?[0-9]+$') THEN TRY_CAST(f2 AS BIGINT) END AS item_id,
         CASE WHEN nf = 4 AND regexp_matches(f3, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f3 AS DOUBLE) END AS rating,
         CASE WHEN nf = 4 AND regexp_matches(f4, '^[0-9]{1,10}$') THEN to_timestamp(TRY_CAST(f4 AS BIGINT)) END AS rated_at,
         text, nf
  FROM lines_fields
),
lines_judged AS (
  SELECT *, CASE WHEN text = '' THEN 'empty_line' WHEN nf <> 4 THEN 'field_count'
                 WHEN user_id IS NULL THEN 'bad_user_id' WHEN item_id IS NULL THEN 'bad_item_id'
                 WHEN rating IS NULL THEN 'bad_rating'
                 WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'rating_off_scale'
                 WHEN rated_at IS NULL THEN 'bad_timestamp' END AS reason
  FROM lines_parsed
),
batch AS (
  SELECT file_name, line_no, user_id, item_id, rating, rated_at FROM lines_judged WHERE reason IS NULL
)"""

INGEST_RATING_LINES_SQL = "WITH " + PARSE_LINES_CTE + """
SELECT * FROM batch
"""

RATING_LINE_QUARANTINE_SQL = "WITH " + PARSE_LINES_CTE + """
SELECT file_name, line_no, line, reason FROM lines_judged WHERE reason IS NOT NULL
"""


def rating_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, parsed, quarantined and blank lines, and the
    smallest other file whose line sequence is exactly equal.

    Files are grouped by a signature (line count and two XOR hashes of
    ``(line_no, line)``).  Within a group each file is compared line by line
    with the group's smallest file only, joined on ``line_no``, so the check
    is linear in the lines even when a file was re-sent many times.  Equal
    files form a class: each member's copy is the class's smallest file, and
    the smallest file's copy is the next smallest member.
    """
    t = ingested_lines(spark, data_dir)
    stats = t.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("outcome") == "parsed", 1)).alias("n_parsed"),
        F.count(F.when(rl.strip_cr("line") == "", 1)).alias("n_blank"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.hash("line_no", "line").cast("long")).alias("_h2"))
    sig = ["n_lines", "_h1", "_h2"]
    groups = stats.groupBy(*sig).agg(F.min("file_name").alias("_canon"), F.count(F.lit(1)).alias("_size"))
    members = (stats.join(groups.where(F.col("_size") > 1), sig)
               .where(F.col("file_name") != F.col("_canon")).select("file_name", "_canon", "n_lines"))
    mine = t.select("file_name", "line_no", F.col("line").alias("_mine"))
    canon = t.select(F.col("file_name").alias("_canon"), "line_no", F.col("line").alias("_theirs"))
    equal = (mine.join(members, "file_name").join(canon, ["_canon", "line_no"])
             .where(F.col("_mine") == F.col("_theirs"))
             .groupBy("file_name", "_canon", "n_lines").agg(F.count(F.lit(1)).alias("_m"))
             .where(F.col("_m") == F.col("n_lines")).select("file_name", "_canon"))
    canon_copy = equal.groupBy(F.col("_canon").alias("file_name")).agg(F.min("file_name").alias("_next"))
    return (stats.join(equal, "file_name", "left").join(canon_copy, "file_name", "left")
            .select("file_name", "n_lines", "n_parsed",
                    (F.col("n_lines") - F.col("n_parsed")).alias("n_quarantined"), "n_blank",
                    F.coalesce("_canon", "_next").alias("copy_of")))


RATING_LINE_FAULTS_SQL = "WITH " + PARSE_LINES_CTE + """,
per_file AS (
  SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_parsed,
         count(*) FILTER (WHERE text = '') AS n_blank,
         string_agg(line_no::VARCHAR || chr(1) || line, chr(2) ORDER BY line_no) AS body
  FROM lines_judged GROUP BY file_name
)
SELECT p.file_name, p.n_lines, p.n_parsed, p.n_lines - p.n_parsed AS n_quarantined, p.n_blank,
       (SELECT min(q.file_name) FROM per_file q WHERE q.file_name <> p.file_name AND q.body = p.body) AS copy_of
FROM per_file p
"""


def upsert_rating_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the parsed rating-line batch into the usable rating history,
    keyed on the event ``(user_id, item_id, rated_at)``; the batch wins.
    The merged history is written; rerunning with the same batch on it
    changes nothing."""
    data = RatingData(spark, data_dir)
    history = data.usable().select("user_id", "item_id", "rated_at", "rating_id", "rating")
    batch = ingest_rating_lines(spark, data_dir)
    merged = merge_history(history, batch)
    key = [data._inputs, tables.fingerprint(spark, data_dir, "rating_lines")]
    return session.materialize(spark, "upsert_rating_batch", key, lambda: merged)


def merge_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` (file_name, line_no, user_id, item_id, rated_at, rating)
    into ``history`` (user_id, item_id, rated_at, rating_id, rating).

    Both sides are first collapsed to one row per event (the history's greatest
    rating_id, the batch's greatest ``(file_name, line_no)``), then one full outer
    join on the event key.  Few events repeat in the history, so it is shuffled as
    it is: collapsing it before would sort whole input files and save no row.
    """
    key = ["user_id", "item_id", "rated_at"]
    h = history.repartition(*key).groupBy(*key).agg(F.max(F.struct("rating_id", "rating")).alias("h"))
    b = batch.groupBy(*key).agg(F.max(F.struct("file_name", "line_no", "rating")).alias("b"))
    j = h.join(b, key, "full")
    in_batch = F.col("b").isNotNull()
    return j.select(*key, F.when(in_batch, F.col("b.rating")).otherwise(F.col("h.rating")).alias("rating"),
                    F.col("h.rating_id").alias("rating_id"), in_batch.alias("from_batch"))


UPSERT_RATING_BATCH_SQL = "WITH " + USABLE_CTE + "," + PARSE_LINES_CTE + """,
h AS (
  SELECT user_id, item_id, rated_at, arg_max(rating, rating_id) AS rating, max(rating_id) AS rating_id
  FROM usable GROUP BY ALL
),
b AS (
  SELECT user_id, item_id, rated_at, arg_max(rating, (file_name, line_no)) AS rating
  FROM batch GROUP BY ALL
)
SELECT coalesce(b.user_id, h.user_id) AS user_id, coalesce(b.item_id, h.item_id) AS item_id,
       coalesce(b.rated_at, h.rated_at) AS rated_at,
       CASE WHEN b.user_id IS NOT NULL THEN b.rating ELSE h.rating END AS rating,
       h.rating_id, b.user_id IS NOT NULL AS from_batch
FROM h FULL OUTER JOIN b ON h.user_id = b.user_id AND h.item_id = b.item_id AND h.rated_at = b.rated_at
"""


def score_batch(model, batch: DataFrame, titles: DataFrame) -> DataFrame:
    """Score parsed rating rows with ``model``; genres come from the catalogue
    (null for a missing film)."""
    rows = batch.join(titles.select("item_id", "genres"), "item_id", "left")
    return model.transform(rows).select("file_name", "line_no", "user_id", "item_id", "genres",
                                        "prediction", "residual")


def score_rating_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every parsed rating line with the saved final model."""
    from halfstar.operators.model import AdditiveModel
    data = RatingData(spark, data_dir)
    model = AdditiveModel.load(spark, data.saved_final_model())
    return score_batch(model, ingest_rating_lines(spark, data_dir), data.titles())


SCORE_RATING_BATCH_SQL = "WITH " + HOLDOUT_CTE + model_cte("fm", "dev", 5, 5) + "," \
    + PARSE_LINES_CTE + """
SELECT x.file_name, x.line_no, x.user_id, x.item_id, t.genres,
       m.mu + coalesce(i.b_item, 0.0) + coalesce(u.b_user, 0.0) + coalesce(c.b_ug, 0.0) AS prediction,
       x.rating - (m.mu + coalesce(i.b_item, 0.0) + coalesce(u.b_user, 0.0) + coalesce(c.b_ug, 0.0)) AS residual
FROM batch x LEFT JOIN titles t ON x.item_id = t.item_id
CROSS JOIN fm_mu m
LEFT JOIN fm_item i ON x.item_id = i.item_id
LEFT JOIN fm_user u ON x.user_id = u.user_id
LEFT JOIN fm_cell c ON x.user_id = c.user_id AND t.genres IS NOT DISTINCT FROM c.genres
"""
