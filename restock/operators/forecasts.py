"""Forecast tables: cleaning, long form, latest row per product, and realised sales.

A forecast table has ``sku_id, day`` and nine ``pred_{H}d_q{P}`` columns, the
forecast of units sold over the H days after ``day`` at quantile P/100.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.columns import HORIZONS, QUANTILES, forecast_columns, pred_col, quantile_label
from restock.functions.expressions import nan_to_null
from restock.operators.panel import dated_lines


def clean_forecasts(forecasts: DataFrame, horizons: Sequence[int] = HORIZONS,
                    quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Forecast rows with NaN turned into NULL, columns in quantile-major order."""
    cols = forecast_columns(horizons, quantiles)
    return forecasts.select("sku_id", "day", *[nan_to_null(c).alias(c) for c in cols])


def forecast_long_form(forecasts: DataFrame, horizons: Sequence[int] = HORIZONS,
                       quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """One row per (forecast row, horizon, quantile); repeated rows stay repeated."""
    cleaned = clean_forecasts(forecasts, horizons, quantiles)
    cells = F.array(*[
        F.struct(F.lit(int(h)).alias("horizon"), F.lit(float(q)).alias("quantile"),
                 F.col(pred_col(h, q)).alias("forecast"))
        for q in quantiles for h in horizons
    ])
    return cleaned.select("sku_id", "day", F.inline(cells))


def latest_forecast_per_sku(forecasts: DataFrame, horizons: Sequence[int] = HORIZONS,
                            quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Each product's forecast row of its latest day, with the number of rows on that day.

    When a day was uploaded several times the row with the smallest values
    (compared column by column, NULL first) is used, so reruns pick the same row.
    Aggregates by (product, day) first, so a product with many rows is reduced
    map-side before the product-level step.
    """
    cols = forecast_columns(horizons, quantiles)
    cleaned = clean_forecasts(forecasts, horizons, quantiles)
    per_day = cleaned.groupBy("sku_id", "day").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(F.struct(*cols)).alias("preds"),
    )
    latest = per_day.groupBy("sku_id").agg(F.max(F.struct("day", "n_versions", "preds")).alias("r"))
    return latest.select("sku_id", F.col("r.day").alias("day"), F.col("r.n_versions").alias("n_versions"),
                         *[F.col(f"r.preds.{c}").alias(c) for c in cols])


def last_order_day(lines: DataFrame) -> Column:
    """Scalar: the latest date of a non-null order timestamp."""
    return lines.where(F.col("timestamp").isNotNull()).agg(F.max(F.to_date("timestamp"))).scalar()


def future_sales(keys: DataFrame, lines: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Units each product sold on days day+1 .. day+H, for every distinct (sku_id, day) of ``keys``.

    A product's daily sums run up to a total, which is looked up at the key's day and at the end
    of each horizon; the difference is what was sold in between. A key thus takes part with
    one row for each end, however long the horizons. Columns ``sold_{H}d`` are 0 when nothing sold.
    """
    daily = dated_lines(lines).groupBy("sku_id", "day").agg(F.sum("qty").alias("units"))
    ends = F.explode(F.array(*map(F.lit, [0, *horizons]))).alias("after")
    asked = keys.select("sku_id", "day").distinct().select("sku_id", F.col("day").alias("key"), ends)
    nothing = F.lit(None)
    both = (daily.select("sku_id", "day", "units", nothing.cast("date").alias("key"), nothing.cast("int").alias("after"))
            .union(asked.select("sku_id", F.date_add("key", F.col("after")), nothing.cast("long"), "key", "after")))
    # Rows of the same day count together, so a lookup sees its own day's units.
    upto = Window.partitionBy("sku_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = both.withColumn("total", F.coalesce(F.sum("units").over(upto), F.lit(0))).where("after IS NOT NULL")

    def total(after: int) -> Column:
        return F.max(F.when(F.col("after") == after, F.col("total")))

    return totals.groupBy("sku_id", F.col("key").alias("day")).agg(
        *[(total(h) - total(0)).cast("long").alias(f"sold_{h}d") for h in horizons])


def forecast_actual_pairs(forecasts: DataFrame, lines: DataFrame, horizons: Sequence[int] = HORIZONS,
                          quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Every forecast cell next to the units actually sold over its horizon.

    Only horizons that end on or before the last order date are kept; NULL
    forecasts stay as rows.
    """
    long = forecast_long_form(forecasts, horizons, quantiles)
    actual = future_sales(forecasts, lines, horizons)
    last_day = last_order_day(lines)
    pairs = long.join(actual, ["sku_id", "day"], "left").where(F.date_add("day", F.col("horizon")) <= last_day)
    realised = F.lit(None).cast("long")
    for h in horizons:
        realised = F.when(F.col("horizon") == h, F.coalesce(F.col(f"sold_{h}d"), F.lit(0))).otherwise(realised)
    return pairs.select("sku_id", "day", "horizon", "quantile", "forecast", realised.cast("long").alias("actual"))


def quantile_grid(spark, horizons: Sequence[int] = HORIZONS, quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """The (quantile, horizon) grid as a tiny DataFrame of parameters."""
    for q in quantiles:
        quantile_label(q)
    rows = [(float(q), int(h)) for q in quantiles for h in horizons]
    return spark.createDataFrame(rows, "quantile double, horizon int")
