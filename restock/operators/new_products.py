"""Demand of new products, learned from the first weeks of all products together.

A product has age 1 on the date of its first order line. Products already on sale in the
first weeks of the history are left out, as they may be older than their first line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.columns import HORIZONS, QUANTILES, pred_col, target_col
from restock.operators.calendar import span_bounds
from restock.operators.panel import dated_lines
from restock.operators.pooled_fit import fit_pooled

YOUNGEST, OLDEST = 7, 41
KNOWN_AFTER_DAYS = 21
INPUTS = ["recent_daily", "lifetime_daily"]
MODEL = "horizon int, quantile double, intercept double, coef array<double>, n_train long, train_loss double"


def first_weeks(lines: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Every new product on each date from age 7 to 41: mean daily units over the last 7 dates and since age 1, and the units sold on the next dates.

    ``next_{H}d`` is NULL where the history ends within H dates. ``is_last`` marks the history's last date.
    """
    dated = dated_lines(lines)
    lo, hi = span_bounds(dated.select("day"))
    daily = dated.groupBy("sku_id", "day").agg(F.sum("qty").alias("qty"))
    aged = (daily.withColumn("first_day", F.min("day").over(Window.partitionBy("sku_id")))
            .where(F.col("first_day") >= F.date_add(lo, KNOWN_AFTER_DAYS))
            .withColumn("age", F.datediff("day", "first_day") + 1))
    # Units up to each age, from 0 on.
    totals = F.array(*[F.coalesce(F.sum(F.when(F.col("age") <= age, F.col("qty"))), F.lit(0)) for age in range(OLDEST + max(horizons) + 1)])
    products = aged.groupBy("sku_id", "first_day").agg(totals.alias("totals"))
    rows = products.select("*", F.explode(F.sequence(F.lit(YOUNGEST), F.lit(OLDEST))).alias("age"))

    def up_to(age: Column) -> Column:
        return F.get("totals", age)

    age, day = F.col("age"), F.date_add("first_day", F.col("age") - 1)
    ahead = [F.when(F.date_add(day, h) <= hi, up_to(age + h) - up_to(age)).alias(target_col(h)) for h in horizons]
    return rows.where(day <= hi).select(
        "sku_id", day.alias("day"), "age", ((up_to(age) - up_to(age - 7)) / 7).alias(INPUTS[0]), (up_to(age) / age).alias(INPUTS[1]),
        *ahead, (day == hi).alias("is_last"))


def fit_new_products(rows: DataFrame, horizons: Sequence[int] = HORIZONS, quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """One linear forecast for all products of ``first_weeks`` per horizon and quantile; a horizon without training rows has none."""
    horizon = {target_col(h): h for h in horizons}
    models = []
    for m in fit_pooled(rows, INPUTS, list(horizon), quantiles):
        intercept, *coef = (m.weights * m.scale).tolist()
        models.append((horizon[m.target], m.quantile, intercept, coef, m.n, float(m.loss)))
    return rows.sparkSession.createDataFrame(models, MODEL)


def forecast_new_products(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Forecasts of the products that are aged 7 to 41 on the history's last date, one column for each row of ``models`` (a few)."""
    forecasts = []
    for m in models.orderBy("quantile", "horizon").collect():
        units = sum((F.col(name) * weight for name, weight in zip(INPUTS, m.coef)), F.lit(m.intercept))
        forecasts.append(units.alias(pred_col(m.horizon, m.quantile)))
    return rows.where("is_last").select("sku_id", "day", *forecasts)
