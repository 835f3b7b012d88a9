"""Sales summaries: weekly and daily totals, product life spans and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions.expressions import week_end
from restock.operators.calendar import explode_days, span_bounds
from restock.operators.panel import clean_lines, dated_lines, spread_products


def _revenue_terms(lines: DataFrame):
    line_revenue = F.when(F.col("qty").isNotNull() & F.col("price").isNotNull(), F.col("qty") * F.col("price"))
    return F.coalesce(F.sum("qty"), F.lit(0)).cast("long"), F.coalesce(F.sum(line_revenue), F.lit(0.0))


def weekly_sku_sales(lines: DataFrame) -> DataFrame:
    """Units and revenue per product per Monday-to-Sunday week, labelled by its Sunday.

    Every product gets every week from the first to the last label of the table;
    weeks without sales are zero.
    """
    weekly_lines = dated_lines(lines).withColumn("week_end", week_end("day"))
    units, revenue = _revenue_terms(weekly_lines)
    weekly = weekly_lines.groupBy("sku_id", "week_end").agg(units.alias("units"), revenue.alias("revenue"))
    lo, hi = span_bounds(weekly, "week_end")
    grid = spread_products(weekly.select("sku_id").distinct()).select(
        "sku_id", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    out = grid.join(weekly, ["sku_id", "week_end"], "left")
    return out.select("sku_id", "week_end",
                      F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                      F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per date, every date of the history included."""
    dated = clean_lines(lines).where(F.col("timestamp").isNotNull()).withColumn("day", F.to_date("timestamp"))
    units, revenue = _revenue_terms(dated)
    daily = dated.groupBy("day").agg(units.alias("units"), revenue.alias("revenue"),
                                     F.count_distinct("order_id").alias("n_orders"))
    # The calendar has one row per day of the history: a bounded, broadcastable side.
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        explode_days(F.col("lo"), F.col("hi")))
    out = F.broadcast(calendar).join(daily, "day", "left")
    return out.select("day",
                      F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                      F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                      F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders"))


def sku_activity(lines: DataFrame) -> DataFrame:
    """Each product's first and last order date, active days, units and lines."""
    per_day = dated_lines(lines).groupBy("sku_id", "day").agg(
        F.sum("qty").alias("units"), F.count(F.lit(1)).alias("n_lines"))
    return per_day.groupBy("sku_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("units").alias("units"), F.sum("n_lines").alias("n_lines"))


def sku_price_history(lines: DataFrame) -> DataFrame:
    """Every (product, price) with first and last time seen, line count and units."""
    priced = clean_lines(lines).where(
        F.col("sku_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("price").isNotNull())
    return priced.groupBy("sku_id", "price").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("n_lines"), F.sum("qty").alias("units"))
