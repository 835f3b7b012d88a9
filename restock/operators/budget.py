"""Purchasing with limited money: one stocking level for all products, the highest that the budget pays for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions.columns import QUANTILES, pred_col
from restock.functions.expressions import nan_to_null
from restock.operators.replenish import current_forecasts, current_stock
from restock.session import cut_lineage

STEPS = 1000  # levels are whole thousandths
COARSE = 30


def last_prices(lines: DataFrame) -> DataFrame:
    """``sku_id`` and ``cost``: the price of each product's latest order line that has one (ties: the larger)."""
    priced = lines.withColumn("price", nan_to_null("price")).where("timestamp IS NOT NULL AND price IS NOT NULL")
    return priced.groupBy("sku_id").agg(F.max(F.struct("timestamp", "price"))["price"].alias("cost"))


def units_needed(step: Column) -> Column:
    """Units to order for the level ``step`` / 1000, from ``stock`` and the ascending forecasts ``f``.

    The forecast runs on straight lines through 0 at level 0 and through each quantile's forecast.
    """
    marks = [0, *[round(q * STEPS) for q in QUANTILES]]
    values = [F.lit(0.0), *[F.col("f")[i] for i in range(len(QUANTILES))]]
    target = F.lit(None).cast("double")
    for i in reversed(range(len(QUANTILES))):
        line = values[i] + (values[i + 1] - values[i]) * (step - marks[i]) / F.lit(float(marks[i + 1] - marks[i]))
        target = F.when(step <= marks[i + 1], line).otherwise(target)
    # Interpolation may end a hair above a whole number.
    return F.greatest(F.ceil(target - F.col("stock") - 1e-6), F.lit(0)).cast("long")


def _affordable(products: DataFrame, steps: range, budget: float | None) -> tuple[int, float]:
    """The last of ``steps`` within the budget, and the budget: by default half of what the last step costs."""
    # Decimals add up to the same total in any order.
    totals = [F.sum((units_needed(F.lit(step)) * F.col("cost")).try_cast("decimal(30,6)")).alias(str(step)) for step in steps]
    costs = [total or 0 for total in products.agg(*totals).first()]  # one row
    budget = costs[-1] / 2 if budget is None else budget
    return max((step for step, cost in zip(steps, costs) if cost <= budget), default=steps[0]), budget


def orders_within_budget(readings: DataFrame, forecasts: DataFrame, lines: DataFrame, budget: float | None = None,
                         horizon: int = 21) -> DataFrame:
    """Every product's order at the highest common stocking level whose orders cost no more than ``budget``.

    Products need a stock count, all forecasts of ``horizon`` and a price; negative counts and forecasts
    are taken as 0. Since orders only grow with the level, two passes over the products find it: one
    over coarse steps, one over the steps between two of them. Without a ``budget``, it is half of
    what stocking up to the highest quantile would cost.
    """
    names = [pred_col(horizon, q) for q in QUANTILES]
    products = cut_lineage(
        current_stock(readings).join(current_forecasts(forecasts, horizon).dropna(subset=names), "sku_id")
        .join(last_prices(lines), "sku_id")
        .select("sku_id", F.greatest("stock", F.lit(0)).alias("stock"), "cost",
                F.sort_array(F.array(*[F.greatest(name, F.lit(0.0)) for name in names])).alias("f")))
    top = round(QUANTILES[-1] * STEPS)
    coarse, budget = _affordable(products, range(0, top + 1, COARSE), budget)
    step, _ = _affordable(products, range(coarse, min(coarse + COARSE, top + 1)), budget)
    units = units_needed(F.lit(step))
    return products.select("sku_id", F.lit(step / STEPS).alias("level"), units.alias("order_quantity"),
                           (units * F.col("cost")).alias("order_value"))
