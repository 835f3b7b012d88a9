"""Parse daily CSV export rows of order lines into typed lines, with a quarantine.

Input rows are text fields as exported: ``file_name, line_no, order_id,
timestamp, sku_id, sku, price, qty``. Every rule is a JVM-side regular
expression or ``try_`` constructor, so parsing runs inside whole-stage code
generation and a bad row yields NULL, never a task failure.

Rules: white space around numeric and date fields is ignored; ``sku`` is kept
as stored (empty is NULL); ``timestamp`` is day first (``d.M.yyyy``,
``d/M/yyyy`` or ``d-M-yyyy``, optionally followed by ``H:mm`` or ``H:mm:ss``)
or ISO ``yyyy-MM-dd HH:mm:ss``, a date alone meaning midnight; ``order_id`` is
empty or a whole number; ``sku_id`` is a whole number; ``price`` is a number
with a decimal point or comma; ``qty`` is a whole number, a trailing ``.0``
allowed. Header lines repeated inside a file are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["order_id", "timestamp", "sku_id", "sku", "price", "qty"]
# Day-first date with one consistent separator, optional time; and the ISO form.
DAY_FIRST = r"^(\d{1,2})([./-])(\d{1,2})\2(\d{4})(?:\s+(\d{1,2}):([0-5]\d)(?::([0-5]\d))?)?\z"
ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d):([0-5]\d)\z"
WHOLE = r"^[+-]?\d+\z"
WHOLE_OR_DOT_ZERO = r"^[+-]?\d+(\.0+)?\z"
DECIMAL = r"^[+-]?(\d+([.,]\d*)?|[.,]\d+)\z"
WHITE_SPACE = " \t\n\r\f\v"


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def _int_part(part: Column) -> Column:
    return F.when(part != "", part.cast("int"))


def parse_timestamp(raw: Column) -> Column:
    """Day-first or ISO timestamp text to ``timestamp_ntz``; NULL when not one of the forms or impossible."""
    text = F.btrim(raw, F.lit(WHITE_SPACE))
    first = text.rlike(DAY_FIRST)
    iso = text.rlike(ISO)

    def built(pattern: str, d: int, m: int, y: int, hh: int, mm: int, ss: int) -> Column:
        return F.try_make_timestamp_ntz(
            _int_part(_group(text, pattern, y)), _int_part(_group(text, pattern, m)),
            _int_part(_group(text, pattern, d)),
            F.coalesce(_int_part(_group(text, pattern, hh)), F.lit(0)),
            F.coalesce(_int_part(_group(text, pattern, mm)), F.lit(0)),
            F.coalesce(_int_part(_group(text, pattern, ss)), F.lit(0)).cast("decimal(16,6)"))

    return (F.when(first, built(DAY_FIRST, 1, 3, 4, 5, 6, 7))
            .when(iso, built(ISO, 3, 2, 1, 4, 5, 6)))


def parse_whole(raw: Column, allow_dot_zero: bool = False) -> Column:
    """Whole-number text to ``bigint`` (sign kept); NULL when not a whole number or beyond ``bigint``."""
    text = F.btrim(raw, F.lit(WHITE_SPACE))
    pattern = WHOLE_OR_DOT_ZERO if allow_dot_zero else WHOLE
    digits = F.regexp_replace(text, r"\.0+\z", "") if allow_dot_zero else text
    return F.when(text.rlike(pattern), digits.try_cast("long"))


def parse_decimal(raw: Column) -> Column:
    """Number text with a decimal point or comma to ``double``; NULL otherwise."""
    text = F.btrim(raw, F.lit(WHITE_SPACE))
    return F.when(text.rlike(DECIMAL), F.regexp_replace(text, ",", ".").try_cast("double"))


def is_header(rows: DataFrame) -> Column:
    cond = F.lit(True)
    for name in FIELDS:
        cond = cond & (F.btrim(F.col(name), F.lit(WHITE_SPACE)) == F.lit(name))
    return F.coalesce(cond, F.lit(False))


def parse_feed(rows: DataFrame) -> DataFrame:
    """Typed columns plus ``reason``: NULL for a good row, else the first rule it breaks.

    Header lines are dropped; copies of a (file_name, line_no) collapse to one row.
    """
    data = rows.where(~is_header(rows)).dropDuplicates(["file_name", "line_no"])
    empty_order = F.coalesce(F.btrim(F.col("order_id"), F.lit(WHITE_SPACE)) == "", F.lit(True))
    typed = data.select(
        "file_name", "line_no",
        F.when(~empty_order, parse_whole(F.col("order_id"))).alias("order_id"),
        parse_timestamp(F.col("timestamp")).alias("timestamp"),
        parse_whole(F.col("sku_id")).alias("sku_id"),
        F.when(F.col("sku") != "", F.col("sku")).alias("sku"),
        parse_decimal(F.col("price")).alias("price"),
        parse_whole(F.col("qty"), allow_dot_zero=True).alias("qty"),
        empty_order.alias("_no_order"),
    )
    reason = (F.when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
              .when(~F.col("_no_order") & F.col("order_id").isNull(), F.lit("bad_order_id"))
              .when(F.col("sku_id").isNull(), F.lit("bad_sku_id"))
              .when(F.col("price").isNull(), F.lit("bad_price"))
              .when(F.col("qty").isNull(), F.lit("bad_qty")))
    return typed.withColumn("reason", reason).drop("_no_order")


PARSED_COLUMNS = ["file_name", "line_no", "order_id", "timestamp", "sku_id", "sku", "price", "qty"]


def parsed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def file_day(file_name: Column) -> Column:
    """Export date in a file name ``orders_YYYY-MM-DD_xNNN.csv``; NULL if absent."""
    return F.try_to_date(F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
