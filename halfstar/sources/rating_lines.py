"""Parsing of plain-text rating lines ``user_id::item_id::rating::epoch_seconds``.

Every rule is a column expression, so parsing runs inside the JVM under
whole-stage codegen and a bad line is data, never an exception: it gets a
``reason`` and goes to quarantine.  Rules, in order:

* drop one trailing carriage return, then ASCII spaces around each field;
* the line splits on ``::`` into exactly four fields;
* fields 1 and 2 are base-10 integers that fit a long;
* field 3 is a decimal number with ``.`` as mark whose value is on the
  half-star scale (``4`` and ``4.0`` are both 4.0);
* field 4 is an unsigned integer of at most ten digits: seconds since
  1970-01-01 UTC (millisecond epochs have thirteen digits and fail).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import is_half_star

INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
EPOCH = r"^[0-9]{1,10}\z"

PARSED_COLUMNS = ["file_name", "line_no", "user_id", "item_id", "rating", "rated_at"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def strip_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def parse_line(line: str | Column) -> Column:
    """A struct ``(user_id, item_id, rating, rated_at, reason)``; ``reason`` is
    null for a line that parses, else why it does not."""
    text = strip_cr(line)
    fields = F.split(text, "::", -1)
    f = [F.trim(F.try_element_at(fields, F.lit(i))) for i in range(1, 5)]
    four = F.size(fields) == 4
    uid = F.when(four & f[0].rlike(INTEGER), f[0].try_cast("long"))
    iid = F.when(four & f[1].rlike(INTEGER), f[1].try_cast("long"))
    val = F.when(four & f[2].rlike(DECIMAL), f[2].try_cast("double"))
    epoch = F.when(four & f[3].rlike(EPOCH), f[3].try_cast("long"))
    reason = (F.when(text == "", "empty_line")
              .when(~four, "field_count")
              .when(uid.isNull(), "bad_user_id")
              .when(iid.isNull(), "bad_item_id")
              .when(val.isNull(), "bad_rating")
              .when(~is_half_star(val), "rating_off_scale")
              .when(epoch.isNull(), "bad_timestamp"))
    return F.struct(uid.alias("user_id"), iid.alias("item_id"), val.alias("rating"),
                    F.timestamp_seconds(epoch).alias("rated_at"), reason.alias("reason"))


def parse_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Add the parse of ``line`` to ``lines``: columns ``user_id``, ``item_id``,
    ``rating``, ``rated_at`` and ``reason`` (null when the line parses)."""
    p = parse_line("line").alias("_p")
    return lines.select(*keys, "line", p).select(*keys, "line", "_p.*")


def parsed_rows(parsed: DataFrame, *keys: str) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        *keys, "user_id", "item_id", "rating", "rated_at")


def quarantined_rows(parsed: DataFrame, *keys: str) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*keys, "line", "reason")
