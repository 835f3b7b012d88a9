"""Figures worked out by hand for decisions: stocking levels, publishing a model, scoring, hours where clocks change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from restock.operators import  replenish
from restock.plans import loading
from restock.sources.tables import FORECASTS, ORDER_LINES, STOCK_READINGS

START = dt.datetime(2024, 1, 1, 12)


def at(day):
    return START + dt.timedelta(days=day)


def test_products_are_stocked_to_their_own_level(spark):
    # A laptop is slow to reorder and stocked to the optimistic forecast, a keyboard to the conservative one.
    forecasts = spark.createDataFrame([(sku, START.date(), *[None, None, q10, None, None, q50, None, None, q90])
                                       for sku, q10, q50, q90 in ((1, 3.0, 5.0, 8.0), (2, 10.0, 25.0, 47.0), (3, 10.0, 25.0, 47.0),
                                                                  (4, 10.0, None, 47.0))], FORECASTS)
    readings = spark.createDataFrame([(sku, sku, START, START, stock) for sku, stock in ((1, 0), (2, 0), (3, 9), (4, 1), (5, 0))],
                                     STOCK_READINGS)
    levels = spark.createDataFrame([(1, 0.9), (2, 0.5), (3, 0.7), (4, 0.6)], "sku_id long, level double")
    found = replenish.orders_to_level(readings, forecasts, levels).orderBy("sku_id").collect()
    assert [(row.target, row.order_quantity) for row in found] == [(8.0, 8), (25.0, 25), (pytest.approx(36.0), 27), (None, 0), (None, 0)]
    enough = readings.where("sku_id = 3").withColumn("stock", F.lit(10).cast("long"))
    assert replenish.orders_to_level(enough, forecasts, levels).first().order_quantity == 0


def steady_lines(spark):
    """One unit a day for 69 days, then two."""
    return spark.createDataFrame([(day, at(day), 1, "p", 4.0, 1 if day < 69 else 2, at(day)) for day in range(100)], ORDER_LINES)


def test_hours_stay_apart_where_clocks_change(spark, scratch):
    taken = [dt.datetime(2024, 3, 10, 2 + i, 30) for i in (0, 1)]
    spark.createDataFrame([(i, 1, at, at, i) for i, at in enumerate(taken)], STOCK_READINGS).write.parquet(f"{scratch}/stock_readings.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = loading.hourly_stock_levels(spark, scratch, f"{scratch}/levels").select(F.col("hour_start").cast("string"), "last_stock").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(tuple(row) for row in found) == [("2024-03-10 02:00:00", 0), ("2024-03-10 03:00:00", 1)]
