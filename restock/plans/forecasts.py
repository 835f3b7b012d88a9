"""Forecast evaluation and missed-profit jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import evaluation, forecasts
from restock.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "forecast_upload"), read_table(spark, tables_dir, "order_lines")


def forecast_long_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per uploaded forecast cell."""
    return forecasts.forecast_long_form(read_table(spark, tables_dir, "forecast_upload"))


def latest_forecast_per_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's most recent forecast row."""
    return forecasts.latest_forecast_per_sku(read_table(spark, tables_dir, "forecast_upload"))


def forecast_actual_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast cells next to the sales that followed."""
    return forecasts.forecast_actual_pairs(*_inputs(spark, tables_dir))


def loss_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled pinball loss per quantile and horizon."""
    return evaluation.loss_grid(*_inputs(spark, tables_dir))


def sku_pinball_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pinball loss per product, horizon and quantile."""
    return evaluation.sku_pinball_loss(*_inputs(spark, tables_dir))


def quantile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of actuals at or below each quantile forecast."""
    return evaluation.quantile_coverage(*_inputs(spark, tables_dir))


def model_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortages and leftovers under the uploaded forecasts and under the rule of thumb they replace."""
    return evaluation.model_vs_baseline(*_inputs(spark, tables_dir))


def missed_profit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly revenue and missed profit of Monday 7-day median forecasts."""
    return evaluation.weekly_missed_profit(evaluation.monday_shortfalls(*_inputs(spark, tables_dir)))


def missed_profit_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and missed profit per product."""
    return evaluation.missed_profit_by_sku(evaluation.monday_shortfalls(*_inputs(spark, tables_dir)))


def bootstrap_resample(spark: SparkSession, tables_dir: str, n_resamples: int = 1000, seed: int = 7) -> DataFrame:
    """B resamples of the weekly missed-profit rows."""
    weekly = missed_profit_report(spark, tables_dir)
    return evaluation.bootstrap_resample(weekly, n_resamples, seed)


def missed_profit_interval(spark: SparkSession, tables_dir: str, n_resamples: int = 1000,
                           seed: int = 7) -> DataFrame:
    """Bootstrap mean and 95% interval of weekly missed profit."""
    weekly = missed_profit_report(spark, tables_dir)
    return evaluation.bootstrap_interval(weekly, n_resamples=n_resamples, seed=seed)
