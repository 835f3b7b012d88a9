"""Loading and incremental jobs over a tables folder.

Each job stores its tables, logs and stream checkpoints in a folder it is given,
or in a new folder under the session's checkpoint root. Streaming jobs read the
input table as a file stream, run until the available data is processed, and
return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions.columns import forecast_columns
from restock.functions.expressions import nan_to_null
from restock.operators.forecasts import latest_forecast_per_sku
from restock.session import work_path
from restock.sources import snapshots
from restock.sources.csv_files import read_forecasts
from restock.sources.tables import FORECASTS, read_table
from restock.streaming import demand, ingest, panel, status, stock
from restock.streaming.sources import table_files


def load_forecast_upload(upload: DataFrame, table: str) -> DataFrame:
    """Check an uploaded forecast file and publish it as the new current forecast table.

    Fails, leaving the current table in place, when ``sku_id``, ``day`` or a
    forecast column is missing. Rows are kept as given (repeats too), NaN
    becomes NULL, and columns are put in their published order.
    """
    needed = ["sku_id", "day", *forecast_columns()]
    missing = [c for c in needed if c not in upload.columns]
    if missing:
        raise ValueError(f"forecast upload lacks columns: {missing}")
    typed = upload.select(F.col("sku_id").cast("long").alias("sku_id"), F.col("day").cast("date").alias("day"),
                          *[nan_to_null(F.col(c).cast("double")).alias(c) for c in forecast_columns()])
    version = snapshots.publish(typed, table)
    return snapshots.read_version(upload.sparkSession, table, version, FORECASTS)


def load_forecast_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Publish the forecasts of a headed CSV file, or of a folder of them, as the new current forecast table."""
    return load_forecast_upload(read_forecasts(spark, path), table)


def current_forecasts(spark: SparkSession, table: str) -> DataFrame:
    """The current forecast table: the latest complete upload."""
    return snapshots.read_latest(spark, table, FORECASTS)


def forecast_upload_load(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load the uploaded forecast file as the current forecast table."""
    table = table or work_path(spark, "forecast_table")
    return load_forecast_upload(read_table(spark, tables_dir, "forecast_upload"), table)


def order_feed_ingest(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Parse the CSV export rows and append the good ones to an order-lines table."""
    store = store or work_path(spark, "order_feed_ingest")
    ingest.ingest_feed(read_table(spark, tables_dir, "order_feed"), f"{store}/lines", f"{store}/quarantine")
    return ingest.ingested_lines(spark, f"{store}/lines")


def order_status_latest(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the order status history into the current-status table."""
    store = store or work_path(spark, "order_status_latest")
    status.merge_status(read_table(spark, tables_dir, "order_status"), store)
    return status.current_status(spark, store)


def daily_panel_incremental(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stream the order lines into the stored daily table and return it."""
    store = store or work_path(spark, "daily_panel_incremental")
    folder, pattern = table_files(spark, tables_dir, "order_lines")
    query = panel.start_panel_stream(spark, folder, f"{store}/table", f"{store}/checkpoint", pattern=pattern)
    query.awaitTermination()
    return panel.stored_panel(spark, f"{store}/table").select("sku_id", "day", "qty", "n_lines", "last_loaded_at")


def stock_readings_dedup(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stream the stock readings into a log holding each reading once."""
    store = store or work_path(spark, "stock_readings_dedup")
    folder, pattern = table_files(spark, tables_dir, "stock_readings")
    query = stock.start_dedup_stream(spark, folder, f"{store}/log", f"{store}/checkpoint", pattern=pattern)
    query.awaitTermination()
    return stock.deduplicated_readings(spark, f"{store}/log")


def latest_stock(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stream the stock readings into the latest-stock-per-product table."""
    store = store or work_path(spark, "latest_stock")
    folder, pattern = table_files(spark, tables_dir, "stock_readings")
    query = stock.start_latest_stock_stream(spark, folder, f"{store}/table", f"{store}/checkpoint", pattern=pattern)
    query.awaitTermination()
    return stock.latest_stock(spark, f"{store}/table")


def hourly_stock_levels(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stream the stock readings into hourly levels: the hours that are final, and those still open so far."""
    store = store or work_path(spark, "hourly_stock_levels")
    folder, pattern = table_files(spark, tables_dir, "stock_readings")
    query = stock.start_hourly_levels_stream(spark, folder, store, pattern=pattern)
    query.awaitTermination()
    return stock.hourly_levels_so_far(spark, store)


def stock_monitor(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Check every arriving stock reading against the current forecasts."""
    store = store or work_path(spark, "stock_monitor")

    def forecasts() -> DataFrame:
        return latest_forecast_per_sku(read_table(spark, tables_dir, "forecast_upload"))

    folder, pattern = table_files(spark, tables_dir, "stock_readings")
    query = stock.start_stock_monitor(spark, folder, forecasts, f"{store}/out", f"{store}/checkpoint", pattern=pattern, trigger={"availableNow": True})
    query.awaitTermination()
    return stock.stock_checks(spark, f"{store}/out")


def stock_alerts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The alerts of the stock check: each arriving reading that won't cover the coming week, once.

    A product's forecast is that of its latest uploaded day; of several uploads for
    that day the largest value counts.
    """
    store = store or work_path(spark, "stock_alerts")
    folder, pattern = table_files(spark, tables_dir, "stock_readings")

    def forecasts() -> DataFrame:
        upload = read_table(spark, tables_dir, "forecast_upload").withColumn("pred_7d_q10", nan_to_null(F.col("pred_7d_q10")))
        per_day = upload.groupBy("sku_id", "day").agg(F.max("pred_7d_q10").alias("pred_7d_q10"))
        return per_day.groupBy("sku_id").agg(F.max_by("pred_7d_q10", "day").alias("pred_7d_q10"))

    query = stock.start_stock_monitor(spark, folder, forecasts, f"{store}/out", f"{store}/checkpoint", pattern=pattern,
                                      trigger={"availableNow": True})
    query.awaitTermination()
    return stock.stock_checks(spark, f"{store}/out", alerts_only=True).drop("low_stock")


def demand_surge_alerts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stream the order lines and warn of products that outsell the optimistic forecast of the week after their latest forecast day."""
    store = store or work_path(spark, "demand_surge_alerts")

    def forecasts() -> DataFrame:
        upload = read_table(spark, tables_dir, "forecast_upload")
        per_day = upload.groupBy("sku_id", "day").agg(F.max(nan_to_null("pred_7d_q90")).alias("forecast"))
        return per_day.groupBy("sku_id").agg(F.max("day").alias("day"), F.max_by("forecast", "day").alias("forecast"))

    folder, pattern = table_files(spark, tables_dir, "order_lines")
    demand.start_surge_stream(spark, folder, forecasts, store, f"{store}/checkpoint", pattern=pattern).awaitTermination()
    return demand.alerts_so_far(spark, forecasts(), store)
