"""Panel, calendar and catalog jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import calendar, panel
from restock.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def daily_sales_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free product-by-day sales, name and price carried forward."""
    return panel.daily_sales_panel(_lines(spark, tables_dir))


def inference_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-by-day sales with name and price only on days with sales."""
    return panel.inference_panel(_lines(spark, tables_dir))


def training_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-by-day sales repeated per catalog entry of the product."""
    return panel.training_panel(_lines(spark, tables_dir))


def sold_units_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-filtered units per catalog entry on every observed date."""
    return panel.sold_units_panel(_lines(spark, tables_dir), read_table(spark, tables_dir, "order_status"))


def observed_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates with at least one order line."""
    return calendar.observed_calendar(_lines(spark, tables_dir))


def contiguous_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date from the first to the last order date."""
    return calendar.contiguous_calendar(_lines(spark, tables_dir))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extent of the order history in one row."""
    return calendar.date_bounds(_lines(spark, tables_dir))


def sku_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (product, name, price) entries."""
    return panel.sku_catalog(_lines(spark, tables_dir))


def daily_sums_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per date, product, name and price."""
    return panel.daily_sums_by_price(_lines(spark, tables_dir))


def price_fanout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with more than one (name, price) pair."""
    return panel.price_fanout_check(_lines(spark, tables_dir))
