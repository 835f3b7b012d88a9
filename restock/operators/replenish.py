"""Purchase advice: turn forecasts and stock levels into order sizes and low-stock flags.

Every operator takes a whole table of stock request lines and the current
forecast table, and answers all lines in one join against each product's latest
forecast row. ``confidence_level`` is the forecast quantile to use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.columns import HORIZONS, QUANTILES, pred_col, quantile_label
from restock.operators.features import FeatureSpec, feature_columns
from restock.operators.forecasts import clean_forecasts, latest_forecast_per_sku
from restock.operators.split import latest_rows

DEFAULT_STOCK = 0
DEFAULT_HORIZON = 7
DEFAULT_LEVEL = 0.1


def choose_forecast(horizon: Column, level: Column, horizons: Sequence[int] = HORIZONS,
                    quantiles: Sequence[float] = QUANTILES) -> Column:
    """The forecast column named by a per-row horizon and level; NULL when none is named."""
    label = F.round(level * F.lit(100.0)).cast("int")
    chosen = F.lit(None).cast("double")
    for q in quantiles:
        for h in horizons:
            chosen = F.when((horizon == F.lit(int(h))) & (label == F.lit(quantile_label(q))),
                            F.col(pred_col(h, q))).otherwise(chosen)
    return chosen


def with_latest_forecasts(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Attach each product's latest forecast row to every request line (left join on sku_id).

    The forecast side has one row per product; a product requested on many lines
    is handled by the adaptive skew-join split rather than by a fan-out.
    """
    latest = latest_forecast_per_sku(forecasts).drop("day", "n_versions")
    return requests.join(latest, "sku_id", "left")


def with_defaults(requests: DataFrame, stock: bool = True, horizon: bool = True, level: bool = True) -> DataFrame:
    out = requests
    if stock:
        out = out.withColumn("stock", F.coalesce(F.col("stock"), F.lit(DEFAULT_STOCK).cast("long")))
    if horizon:
        out = out.withColumn("horizon_days", F.coalesce(F.col("horizon_days"), F.lit(DEFAULT_HORIZON)))
    if level:
        out = out.withColumn("confidence_level", F.coalesce(F.col("confidence_level"), F.lit(DEFAULT_LEVEL)))
    return out


def order_size(forecast: Column, stock: Column) -> Column:
    """Units to order: ceiling of max(forecast - stock, 0); 0 without a forecast."""
    return F.coalesce(F.ceil(F.greatest(forecast - stock, F.lit(0.0))), F.lit(0)).cast("long")


def stock_left(forecast: Column, stock: Column) -> Column:
    """Stock expected at the end of the horizon: max(stock - forecast, 0); 0 without a forecast."""
    return F.coalesce(F.greatest(stock - forecast, F.lit(0.0)), F.lit(0.0))


def runs_low(forecast: Column, stock: Column) -> Column:
    """Stock does not cover the forecast (equality counts); false without a forecast."""
    return F.coalesce(stock - forecast <= F.lit(0.0), F.lit(False))


def with_forecasts_as_of(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Attach to every request line the product's forecast of ``forecast_day``, the last day published before the request.

    The days are matched on their own first: there are at most as many as dates, whatever the
    number of requests, and lines then find their forecasts by product and day.
    """
    asked = requests.select(F.to_date("requested_at").alias("day"), F.lit(True).alias("asked"))
    days = asked.union(forecasts.select("day", F.lit(False))).distinct()
    # On a day that has both, the request comes first: that day's forecasts aren't out yet.
    earlier = Window.orderBy("day", F.desc("asked")).rowsBetween(Window.unboundedPreceding, -1)
    known = F.last(F.when(~F.col("asked"), F.col("day")), ignorenulls=True).over(earlier)
    matched = days.withColumn("forecast_day", known).where("asked").select(F.col("day").alias("requested_on"), "forecast_day")
    dated = requests.withColumn("requested_on", F.to_date("requested_at")).join(matched, "requested_on", "left")
    return (dated.join(clean_forecasts(forecasts).withColumnRenamed("day", "forecast_day"), ["sku_id", "forecast_day"], "left")
            .drop("requested_on"))


def advise(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Request lines with defaults applied, the forecast used, order size, stock left and low flag."""
    return _advice(with_latest_forecasts(with_defaults(requests), forecasts))


def advise_as_of(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """As :func:`advise`, but each request is answered from the forecasts last published before its date."""
    return _advice(with_forecasts_as_of(with_defaults(requests), forecasts), "forecast_day")


def _advice(rows: DataFrame, *more: str) -> DataFrame:
    forecast = choose_forecast(F.col("horizon_days"), F.col("confidence_level"))
    rows = rows.withColumn("forecast", forecast)
    return rows.select(
        "request_id", "line_no", "sku_id", *more, "stock", "horizon_days", "confidence_level", "forecast",
        order_size(F.col("forecast"), F.col("stock")).alias("order_quantity"),
        stock_left(F.col("forecast"), F.col("stock")).alias("stock_left"),
        runs_low(F.col("forecast"), F.col("stock")).alias("low_stock"),
    )


def order_quantity(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    return advise(requests, forecasts).select("request_id", "line_no", "sku_id", "forecast", "order_quantity")


def stock_forecast(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    return advise(requests, forecasts).select("request_id", "line_no", "sku_id", "forecast", "stock_left")


def low_stock_list(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Lines whose stock will not cover the forecast; horizon and level have no default here."""
    rows = with_latest_forecasts(with_defaults(requests, horizon=False, level=False), forecasts)
    rows = rows.withColumn("forecast", choose_forecast(F.col("horizon_days"), F.col("confidence_level")))
    listed = rows.where(F.col("forecast").isNotNull() & (F.col("stock") - F.col("forecast") <= 0))
    return listed.select("request_id", "line_no", "sku_id", "stock", "forecast")


def reorder_plan(requests: DataFrame, forecasts: DataFrame, floor_quantile: float = 0.1,
                 target_quantile: float = 0.9) -> DataFrame:
    """Reorder when stock is below the pessimistic forecast, up to the optimistic one."""
    rows = with_latest_forecasts(with_defaults(requests, level=False), forecasts)
    h = F.col("horizon_days")
    floor = choose_forecast(h, F.lit(floor_quantile))
    target = choose_forecast(h, F.lit(target_quantile))
    rows = rows.withColumn("floor", floor).withColumn("target", target)
    reorder = F.coalesce((F.col("stock") < F.col("floor")) & F.col("target").isNotNull(), F.lit(False))
    qty = F.when(reorder, F.greatest(F.ceil(F.col("target") - F.col("stock")), F.lit(0))).otherwise(F.lit(0))
    return rows.select("request_id", "line_no", "sku_id", "stock", "horizon_days", "floor", "target",
                       reorder.alias("reorder"), qty.cast("long").alias("order_quantity"))


def baseline_forecast(tail_panel: DataFrame, days: int = 60, uplift: float = 0.2,
                      horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Moving-average forecast on the panel's last date: avg over ``days`` rows x H x (1 + uplift)."""
    avg = feature_columns({"avg_60d": FeatureSpec("qty", days, "avg")})[0]
    with_avg = tail_panel.select("sku_id", "day", avg.alias(f"avg_{days}d"))
    last = latest_rows(with_avg)
    return last.select("sku_id", "day", f"avg_{days}d",
                       *[(F.col(f"avg_{days}d") * F.lit(float(h)) * F.lit(1.0 + uplift)).alias(f"base_{h}d")
                         for h in horizons])


def latest_stock_levels(readings: DataFrame) -> DataFrame:
    """Per product, the reading with the latest read_at (ties: larger reading_id) among non-null counts."""
    counted = readings.where(F.col("stock").isNotNull())
    best = counted.groupBy("sku_id").agg(
        F.max(F.struct("read_at", "reading_id", "stock")).alias("r"),
        F.count_distinct("reading_id").alias("n_readings"))
    return best.select("sku_id", F.col("r.reading_id").alias("reading_id"), F.col("r.read_at").alias("read_at"),
                       F.col("r.stock").alias("stock"), "n_readings")


def stock_health(readings: DataFrame, lines: DataFrame, recent_days: int = 14) -> DataFrame:
    """Share of products out of stock, and share stocked but without sales over the recent days."""
    latest = latest_stock_levels(readings)
    dated = lines.where(F.col("timestamp").isNotNull()).withColumn("day", F.to_date("timestamp"))
    last_day = dated.agg(F.max("day")).scalar()
    recent = (dated.where(F.col("sku_id").isNotNull() & (F.col("day") > F.date_sub(last_day, int(recent_days))))
              .groupBy("sku_id").agg(F.sum("qty").alias("recent_units")))
    joined = latest.join(recent, "sku_id", "left")
    units = F.coalesce(F.col("recent_units"), F.lit(0))
    return joined.agg(
        F.count(F.lit(1)).alias("n_products"),
        F.avg((F.col("stock") <= 0).cast("double")).alias("out_of_stock_share"),
        F.avg(((F.col("stock") > 0) & (units <= 0)).cast("double")).alias("idle_share"),
    )


def forecast_at_level(level: Column, horizon: int, quantiles: Sequence[float] = QUANTILES) -> Column:
    """The forecast at any level between the lowest and the highest quantile, on a straight line between its neighbours.

    NULL outside of them, and where a forecast that it needs is NULL.
    """
    found = F.when(level == F.lit(quantiles[0]), F.col(pred_col(horizon, quantiles[0])))
    for low, high in zip(quantiles, quantiles[1:]):
        below, above = F.col(pred_col(horizon, low)), F.col(pred_col(horizon, high))
        between = below + (above - below) * (level - F.lit(low)) / F.lit(high - low)
        found = found.when(level == F.lit(high), above).when((level > F.lit(low)) & (level < F.lit(high)), between)
    return found


def current_stock(readings: DataFrame) -> DataFrame:
    """``sku_id`` and ``stock`` of each product's latest count (ties: larger reading id, then smaller stock)."""
    best = F.max(F.struct("read_at", "reading_id", (-F.col("stock")).alias("less")))
    return readings.where(F.col("stock").isNotNull()).groupBy("sku_id").agg((-best["less"]).alias("stock"))


def current_forecasts(forecasts: DataFrame, horizon: int) -> DataFrame:
    """Each product's forecasts for ``horizon`` on its latest day; of several uploads for that day, the largest values."""
    names = [pred_col(horizon, q) for q in QUANTILES]
    per_day = clean_forecasts(forecasts).groupBy("sku_id", "day").agg(*[F.max(name).alias(name) for name in names])
    return per_day.groupBy("sku_id").agg(F.max(F.struct("day", *names)).alias("latest")).select("sku_id", "latest.*")


def orders_to_level(readings: DataFrame, forecasts: DataFrame, levels: DataFrame, horizon: int = 21,
                    floor: float = QUANTILES[0]) -> DataFrame:
    """Units to order of every counted product, whose stock is brought up to the forecast at the product's own level.

    ``levels`` has ``sku_id`` and ``level``, such as 0.9 for a product that is slow to reorder and must
    not run out. A product is ordered when its latest stock is below the ``floor`` forecast. Of several
    uploads for a product's latest forecast day, each forecast's largest value counts.
    """
    rows = (current_stock(readings).join(levels, "sku_id", "left").join(current_forecasts(forecasts, horizon), "sku_id", "left")
            .withColumn("target", forecast_at_level(F.col("level"), horizon)))
    # Interpolation may end a hair above a whole number.
    units = F.greatest(F.ceil(F.col("target") - F.col("stock") - 1e-6), F.lit(0))
    short = F.col("stock") < F.col(pred_col(horizon, floor))
    return rows.select("sku_id", "stock", "level", "target",
                       F.coalesce(F.when(short, units), F.lit(0)).cast("long").alias("order_quantity"))


def stock_turnover(readings: DataFrame, lines: DataFrame) -> DataFrame:
    """How many days each product's average stock takes to sell, over the dates from its first count to the last count of all.

    A date's stock is that of the last count up to its end, at least 0. A count weighs as many
    days as pass until the next one, so no day has a row of its own.
    """
    counted = readings.where(F.col("stock").isNotNull()).withColumn("day", F.to_date("read_at"))
    end = counted.agg(F.max("day")).scalar()
    last = F.max(F.struct("read_at", "reading_id", (-F.col("stock")).alias("less")))
    daily = counted.groupBy("sku_id", "day").agg(F.greatest(-last["less"], F.lit(0)).alias("stock"))
    until = F.coalesce(F.lead("day").over(Window.partitionBy("sku_id").orderBy("day")), F.date_add(end, 1))
    held = (daily.withColumn("days", F.datediff(until, "day")).groupBy("sku_id")
            .agg(F.min("day").alias("since"), F.sum("days").alias("n_days"), F.sum(F.col("stock") * F.col("days")).alias("stock_days")))
    sales = (lines.where("sku_id IS NOT NULL AND timestamp IS NOT NULL").groupBy("sku_id", F.to_date("timestamp").alias("day"))
             .agg(F.sum("qty").alias("units")).where(F.col("day") <= end))
    sold = (sales.join(held.select("sku_id", "since"), "sku_id").where(F.col("day") >= F.col("since"))
            .groupBy("sku_id").agg(F.sum("units").alias("units")))
    units = F.coalesce("units", F.lit(0))
    return held.join(sold, "sku_id", "left").select(
        "sku_id", F.col("n_days").cast("long").alias("n_days"), (F.col("stock_days") / F.col("n_days")).alias("avg_stock"),
        units.cast("long").alias("units"), F.when(units > 0, F.col("stock_days") / units).alias("days_to_sell"))
