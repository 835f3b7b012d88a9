"""Sales summary jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import sales
from restock.sources.tables import read_table


def weekly_sku_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per product per Sunday-labelled week, empty weeks as zero."""
    return sales.weekly_sku_sales(read_table(spark, tables_dir, "order_lines"))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and orders per date of the whole history."""
    return sales.daily_revenue(read_table(spark, tables_dir, "order_lines"))


def sku_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's selling life."""
    return sales.sku_activity(read_table(spark, tables_dir, "order_lines"))


def sku_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price each product was sold at."""
    return sales.sku_price_history(read_table(spark, tables_dir, "order_lines"))
