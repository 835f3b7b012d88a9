"""Feature, target and split jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import features, panel, split
from restock.sources.tables import read_table

LONGEST_WINDOW = 21


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.quantity_panel(read_table(spark, tables_dir, "order_lines"))


def rolling_mean(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Trailing mean of units per product and date."""
    return features.rolling_mean(_panel(spark, tables_dir), days)


def rolling_quantile(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Trailing exact 10th, 50th and 90th percentiles of units per product and date."""
    return features.rolling_quantiles(_panel(spark, tables_dir), days)


def forward_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold over the next 7, 14 and 21 days."""
    return features.forward_targets(_panel(spark, tables_dir))


def lagged_sum(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Units sold over the N days before each date."""
    return features.lagged_sum(_panel(spark, tables_dir), days)


def feature_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve default rolling features."""
    return features.feature_set(_panel(spark, tables_dir))


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready rows: twelve features and three targets, all defined."""
    return features.training_set(_panel(spark, tables_dir))


def holdout_split(spark: SparkSession, tables_dir: str, test_days: int = 30) -> DataFrame:
    """Trailing holdout of model-ready rows."""
    lines = read_table(spark, tables_dir, "order_lines")
    ready = features.training_set(panel.quantity_panel(lines))
    return split.holdout_split(ready, test_days, last_day=panel.last_ready_day(lines)).select(
        "sku_id", "day", "split")


def date_split(spark: SparkSession, tables_dir: str, cutoff: str = "2024-10-01") -> DataFrame:
    """Model-ready rows split at a calendar date."""
    ready = features.training_set(_panel(spark, tables_dir))
    return split.date_split(ready, cutoff).select("sku_id", "day", "split")


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's twelve features on the last order date."""
    tail = panel.panel_tail(read_table(spark, tables_dir, "order_lines"), LONGEST_WINDOW)
    return split.latest_snapshot(tail)
