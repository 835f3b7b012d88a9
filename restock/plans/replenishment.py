"""Purchase-advice jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators import budget as budget_orders
from restock.operators import panel, replenish, shortages, stocking_replay
from restock.plans import loading, models
from restock.session import work_path
from restock.sources import snapshots
from restock.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "stock_requests"), read_table(spark, tables_dir, "forecast_upload")


def store_advice(advice: DataFrame, advice_path: str) -> DataFrame:
    """Keep the advice of a run as a new version of the table at ``advice_path``; returns the stored rows."""
    version = snapshots.publish(advice, advice_path)
    return snapshots.read_version(advice.sparkSession, advice_path, version, advice.schema)


def purchase_advice(spark: SparkSession, tables_dir: str, forecast_table: str | None = None,
                    advice_path: str | None = None) -> DataFrame:
    """Forecast used, units to order, stock left and low-stock flag per request line, from the current forecast table.

    Without a ``forecast_table``, the uploaded forecasts are loaded as one first.
    """
    if forecast_table is None:
        forecast_table = work_path(spark, "forecast_table")
        loading.forecast_upload_load(spark, tables_dir, forecast_table)
    advice = replenish.advise(read_table(spark, tables_dir, "stock_requests"), loading.current_forecasts(spark, forecast_table))
    return store_advice(advice, advice_path or work_path(spark, "purchase_advice"))


def replenishment_run(lines: DataFrame, requests: DataFrame, model_path: str, forecasts_path: str,
                      advice_path: str) -> DataFrame:
    """Publish forecasts for the day before each request date, then store and return the advice for every request line."""
    spark = requests.sparkSession
    dates = requests.select(F.date_sub(F.to_date("requested_at"), 1).alias("day")).distinct().where("day IS NOT NULL")
    days = sorted(row.day for row in dates.collect())  # a row for each date
    if days:
        models.forecast_days(lines, days, model_path, forecasts_path)
    forecasts = models.published_forecasts(spark, forecasts_path, days)
    return store_advice(replenish.advise_as_of(requests, forecasts), advice_path)


def order_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units to order per request line."""
    return replenish.order_quantity(*_inputs(spark, tables_dir))


def stock_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock expected to remain per request line."""
    return replenish.stock_forecast(*_inputs(spark, tables_dir))


def low_stock_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request lines whose stock will not cover the forecast."""
    return replenish.low_stock_list(*_inputs(spark, tables_dir))


def reorder_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder below the pessimistic forecast, up to the optimistic one."""
    return replenish.reorder_plan(*_inputs(spark, tables_dir))


def baseline_forecast(spark: SparkSession, tables_dir: str, days: int = 60, uplift: float = 0.2) -> DataFrame:
    """Moving-average forecast with a safety uplift on the last order date."""
    tail = panel.panel_tail(read_table(spark, tables_dir, "order_lines"), days)
    return replenish.baseline_forecast(tail, days, uplift)


def stock_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of products out of stock and stocked but idle."""
    return replenish.stock_health(read_table(spark, tables_dir, "stock_readings"),
                                  read_table(spark, tables_dir, "order_lines"))


def stock_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days each product's average stock takes to sell."""
    return replenish.stock_turnover(read_table(spark, tables_dir, "stock_readings"),
                                    read_table(spark, tables_dir, "order_lines"))


def budgeted_orders(spark: SparkSession, tables_dir: str, budget: float | None = None) -> DataFrame:
    """Orders at the highest common stocking level that the budget pays for."""
    return budget_orders.orders_within_budget(*(read_table(spark, tables_dir, name) for name in (
        "stock_readings", "forecast_upload", "order_lines")), budget)


def out_of_stock_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch in which a product was out of stock, and the profit missed in it."""
    return shortages.out_of_stock_losses(read_table(spark, tables_dir, "stock_readings"),
                                         read_table(spark, tables_dir, "order_lines"))


def stocking_level_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units lost and left lying per product, had weekly purchases followed each forecast quantile."""
    return stocking_replay.replay_stocking(read_table(spark, tables_dir, "order_lines"))
