"""Data-quality checks and clean-ups of the raw tables.

Counting copies and distinct rows is done in two aggregation levels: first by
the whole row (partial aggregation collapses copies map-side, however many
there are), then by the report key over the much smaller set of distinct rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions.columns import HORIZONS, QUANTILES, SOLD_STATUSES, forecast_columns, pred_col
from restock.functions.expressions import nan_to_null

LINE_COLUMNS = ["order_id", "timestamp", "sku_id", "sku", "price", "qty", "loaded_at"]


def order_lines_dedup(lines: DataFrame) -> DataFrame:
    """Distinct order lines over all seven columns, with the number of identical copies."""
    return lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def order_lines_quality_report(lines: DataFrame) -> DataFrame:
    """Per load date: rows, nulls per column, bad quantities, repeated rows and late arrivals."""
    distinct = order_lines_dedup(lines)
    price_missing = F.col("price").isNull() | F.isnan("price")
    late = F.col("loaded_at") > F.col("timestamp") + F.expr("INTERVAL 24 HOURS")

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0))).cast("long")

    return distinct.groupBy(F.to_date("loaded_at").alias("load_day")).agg(
        F.sum("copies").cast("long").alias("n_rows"),
        rows_where(F.col("order_id").isNull()).alias("null_order_id"),
        rows_where(F.col("timestamp").isNull()).alias("null_timestamp"),
        rows_where(F.col("sku_id").isNull()).alias("null_sku_id"),
        rows_where(F.col("sku").isNull()).alias("null_sku"),
        rows_where(price_missing).alias("null_price"),
        rows_where(F.col("qty").isNull()).alias("null_qty"),
        rows_where(F.col("qty") <= 0).alias("bad_qty"),
        F.sum(F.col("copies") - 1).cast("long").alias("repeated"),
        rows_where(late).alias("late"),
    )


def status_conflicts(lines: DataFrame, status: DataFrame,
                     sold_statuses: Sequence[int] = SOLD_STATUSES) -> DataFrame:
    """Orders the status-filtered sales table would count more than once, or not at all.

    Flags orders with lines and several sold-status rows, orders with lines but no
    status row, and status rows of orders without lines.
    """
    line_counts = (lines.where(F.col("order_id").isNotNull()).groupBy("order_id")
                   .agg(F.count(F.lit(1)).alias("n_lines")))
    status_counts = (status.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_status_rows"),
        F.sum(F.col("status_id").isin(list(sold_statuses)).cast("long")).alias("n_sold_rows")))
    both = line_counts.join(status_counts, "order_id", "full_outer")
    out = both.select(
        "order_id",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_status_rows", F.lit(0)).cast("long").alias("n_status_rows"),
        F.coalesce("n_sold_rows", F.lit(0)).cast("long").alias("n_sold_rows"))
    n_lines, n_status, n_sold = F.col("n_lines"), F.col("n_status_rows"), F.col("n_sold_rows")
    return out.where(((n_lines > 0) & (n_sold > 1)) | ((n_lines > 0) & (n_status == 0))
                     | ((n_lines == 0) & (n_status > 0)))


def forecast_quality_check(forecasts: DataFrame, horizons: Sequence[int] = HORIZONS,
                           quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Forecast product-days with several versions, missing or negative values, or crossed quantiles."""
    cols = forecast_columns(horizons, quantiles)
    distinct = forecasts.groupBy("sku_id", "day", *cols).agg(F.count(F.lit(1)).alias("copies"))
    clean = {c: nan_to_null(c) for c in cols}
    missing = F.lit(False)
    negative = F.lit(False)
    for c in cols:
        missing = missing | clean[c].isNull()
        negative = negative | F.coalesce(clean[c] < 0, F.lit(False))
    crossed = F.lit(False)
    ordered = sorted(quantiles)
    for h in horizons:
        for lo, hi in zip(ordered, ordered[1:]):
            crossed = crossed | F.coalesce(clean[pred_col(h, lo)] > clean[pred_col(h, hi)], F.lit(False))
    flags = distinct.select("sku_id", "day", "copies", missing.alias("m"), negative.alias("n"), crossed.alias("x"))
    per_day = flags.groupBy("sku_id", "day").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("m").alias("has_missing"), F.max("n").alias("has_negative"), F.max("x").alias("crossed"))
    return per_day.where((F.col("n_distinct") > 1) | F.col("has_missing") | F.col("has_negative")
                         | F.col("crossed"))


def stock_requests_validation(requests: DataFrame, forecasts: DataFrame,
                              horizons: Sequence[int] = HORIZONS,
                              quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Distinct request lines that cannot be answered as given, with one flag per reason."""
    distinct = requests.distinct()
    known = forecasts.select("sku_id").distinct().withColumn("known", F.lit(True))
    per_request_sku = distinct.groupBy("request_id", "sku_id").agg(F.count(F.lit(1)).alias("rows_for_sku"))
    rows = (distinct.join(known, "sku_id", "left")
            .join(per_request_sku, ["request_id", "sku_id"], "left"))
    flags = rows.select(
        "request_id", "line_no", "sku_id",
        (F.col("horizon_days").isNotNull() & ~F.col("horizon_days").isin([int(h) for h in horizons]))
        .alias("bad_horizon"),
        (F.col("confidence_level").isNotNull() & ~F.col("confidence_level").isin([float(q) for q in quantiles]))
        .alias("bad_level"),
        F.col("known").isNull().alias("unknown_sku"),
        F.coalesce(F.col("stock") < 0, F.lit(False)).alias("negative_stock"),
        F.coalesce(F.col("rows_for_sku") > 1, F.lit(False)).alias("repeated_sku"),
    )
    any_flag = (F.col("bad_horizon") | F.col("bad_level") | F.col("unknown_sku") | F.col("negative_stock")
                | F.col("repeated_sku"))
    return flags.where(any_flag)


def latest_order_status(status: DataFrame, sold_statuses: Sequence[int] = SOLD_STATUSES) -> DataFrame:
    """Current status per order: latest changed_at, ties to the larger status_id; NULL statuses ignored."""
    known = status.where(F.col("status_id").isNotNull() & F.col("order_id").isNotNull())
    best = known.groupBy("order_id").agg(
        F.max(F.struct("changed_at", "status_id")).alias("s"), F.count(F.lit(1)).alias("n_rows"))
    return best.select(
        "order_id", F.col("s.status_id").alias("status_id"), F.col("s.changed_at").alias("changed_at"),
        F.col("s.status_id").isin(list(sold_statuses)).alias("sold"), "n_rows")
