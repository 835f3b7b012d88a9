"""Calendars and the extent of the order history.

Every calendar here is derived from the data with aggregates and ``sequence``;
none is collected to the driver. A calendar has at most one row per day of the
history, so its size is bounded by the date span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_days(lines: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """``day`` of every line with a timestamp (one row per line)."""
    return lines.where(F.col(ts_col).isNotNull()).select(F.to_date(ts_col).alias("day"))


def observed_calendar(lines: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Distinct dates on which at least one order line was placed, of any status."""
    return order_days(lines, ts_col).distinct()


def day_span(days: DataFrame, day_col: str = "day") -> DataFrame:
    """One row with ``first_day`` and ``last_day`` of a date column."""
    return days.agg(F.min(day_col).alias("first_day"), F.max(day_col).alias("last_day"))


def span_bounds(days: DataFrame, day_col: str = "day") -> tuple[Column, Column]:
    """First and last date of ``days`` as scalar-subquery columns, usable in any projection."""
    bounds = days.agg(F.struct(F.min(day_col).alias("lo"), F.max(day_col).alias("hi")).alias("b")).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def explode_days(first: Column, last: Column, name: str = "day") -> Column:
    """Generator of every date from ``first`` to ``last``, both ends included."""
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias(name)


def contiguous_calendar(lines: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Every date from the first to the last order date, with no gaps."""
    return day_span(order_days(lines, ts_col)).select(explode_days(F.col("first_day"), F.col("last_day")))


def date_bounds(lines: DataFrame) -> DataFrame:
    """Extent of the order history in one row: first/last day, day count, lines, products, orders."""
    out = lines.agg(
        F.min(F.to_date("timestamp")).alias("first_day"),
        F.max(F.to_date("timestamp")).alias("last_day"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("sku_id").alias("n_products"),
        F.count_distinct("order_id").alias("n_orders"),
    )
    return out.select(
        "first_day", "last_day",
        (F.datediff("last_day", "first_day") + 1).cast("long").alias("n_days"),
        "n_lines", "n_products", "n_orders",
    )
