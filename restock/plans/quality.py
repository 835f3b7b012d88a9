"""Data-quality jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import quality
from restock.session import work_path
from restock.sources import snapshots
from restock.sources.tables import read_table


def order_lines_dedup(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Publish the distinct order lines, with their copy counts, as a new version of ``table``."""
    table = table or work_path(spark, "order_lines_dedup")
    version = snapshots.publish(quality.order_lines_dedup(read_table(spark, tables_dir, "order_lines")), table)
    return snapshots.read_version(spark, table, version)


def order_lines_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problem counts per load date."""
    return quality.order_lines_quality_report(read_table(spark, tables_dir, "order_lines"))


def status_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders counted more than once or not at all by the status-filtered table."""
    return quality.status_conflicts(read_table(spark, tables_dir, "order_lines"),
                                    read_table(spark, tables_dir, "order_status"))


def forecast_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded forecast product-days with problems."""
    return quality.forecast_quality_check(read_table(spark, tables_dir, "forecast_upload"))


def stock_requests_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock request lines that cannot be answered as given."""
    return quality.stock_requests_validation(read_table(spark, tables_dir, "stock_requests"),
                                             read_table(spark, tables_dir, "forecast_upload"))
