"""Demand surges: products that have sold more than the week's optimistic forecast before the week is over.

Order lines arrive in the order in which they were loaded. Their units are logged per product, order
date and moment of loading, without those from before the current forecasts. A moment is judged once a
later one has arrived, so lines that were loaded together count together, in whatever batches they come.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from restock.sources.tables import ORDER_LINES
from restock.streaming.sources import file_stream, run_trigger
from restock.streaming.stores import AppendLog

WEEK_DAYS = 7
SALES = T.StructType([T.StructField("sku_id", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType()),
                      T.StructField("qty", T.LongType()), T.StructField("sold_on", T.DateType())])
ALERTS = T.StructType([T.StructField("sku_id", T.LongType()), T.StructField("forecast", T.DoubleType()),
                       T.StructField("alerted_at", T.TimestampNTZType()), T.StructField("sold", T.LongType()),
                       T.StructField("day", T.DateType())])


def surges(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """The first moment at which each product's units of the week after ``day`` exceed its ``forecast``, and the units then."""
    since = F.datediff("sold_on", "day")
    moments = (sales.join(forecasts, "sku_id").where((since >= 1) & (since <= WEEK_DAYS))
               .groupBy("sku_id", "day", "forecast", "loaded_at").agg(F.sum("qty").alias("qty")))
    so_far = Window.partitionBy("sku_id").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
    first = F.min(F.struct("loaded_at", "sold"))
    return (moments.withColumn("sold", F.sum("qty").over(so_far)).where("sold > forecast")
            .groupBy("sku_id", "day", "forecast").agg(first.alias("first"))
            .select("sku_id", "forecast", F.col("first.loaded_at").alias("alerted_at"), "first.sold", "day"))


def _stores(spark: SparkSession, store_path: str) -> tuple[AppendLog, AppendLog]:
    return AppendLog(spark, f"{store_path}/sales", SALES, "sold_on"), AppendLog(spark, f"{store_path}/alerts", ALERTS, "day")


def _forecast_days(forecasts: DataFrame) -> tuple[list[dt.date], set[dt.date]]:
    """The days of the current forecasts and the dates that they cover: at most a row for each date."""
    days = [row.day for row in forecasts.select("day").distinct().collect()]
    return days, {day + dt.timedelta(days=ahead) for day in days for ahead in range(1, WEEK_DAYS + 1)}


def start_surge_stream(spark: SparkSession, folder: str, forecasts_source: Callable[[], DataFrame], store_path: str,
                       checkpoint_path: str, pattern: str | None = None, max_files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append one alert for each product and forecast day as soon as more than the forecast has been sold.

    ``forecasts_source`` returns ``sku_id``, ``day`` and ``forecast`` of every product's current forecast. It
    is called for every batch, so newly published forecasts count from the next batch on.
    """
    sales, alerts = _stores(spark, store_path)

    def handle(df: DataFrame, batch_id: int) -> None:
        forecasts = forecasts_source()
        lines = df.where("qty IS NOT NULL AND timestamp IS NOT NULL").withColumn("sold_on", F.to_date("timestamp"))
        needed = lines.join(forecasts.select("sku_id", "day"), "sku_id", "left").where("day IS NULL OR sold_on > day")
        sales.write(needed.groupBy("sku_id", "loaded_at", "sold_on").agg(F.sum("qty").alias("qty")), batch_id)
        days, dates = _forecast_days(forecasts)
        closed = sales.read(before_batch=batch_id + 1, partitions=dates).where(F.col("loaded_at") < df.agg(F.max("loaded_at")).scalar())
        raised = alerts.read(before_batch=batch_id, partitions=days).select("sku_id", "day")
        alerts.write(surges(closed, forecasts).join(raised, ["sku_id", "day"], "left_anti"), batch_id)

    return (file_stream(spark, folder, ORDER_LINES, pattern, max_files_per_trigger).writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint_path).trigger(**run_trigger(trigger)).start())


def raised_alerts(spark: SparkSession, store_path: str) -> DataFrame:
    """All alerts appended so far."""
    return _stores(spark, store_path)[1].read()


def alerts_so_far(spark: SparkSession, forecasts: DataFrame, store_path: str) -> DataFrame:
    """The alerts for the current forecasts, with those of the latest moment, for which more lines may still arrive."""
    sales, alerts = _stores(spark, store_path)
    days, dates = _forecast_days(forecasts)
    raised = alerts.read(partitions=days).join(forecasts.select("sku_id", "day"), ["sku_id", "day"], "left_semi").select(ALERTS.names)
    latest = surges(sales.read(partitions=dates), forecasts).join(raised, ["sku_id", "day"], "left_anti").select(ALERTS.names)
    return raised.union(latest).select("sku_id", "day", "forecast", "alerted_at", "sold")
