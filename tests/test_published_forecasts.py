"""Forecasts are published under their day and answer the requests that come after it."""

from __future__ import annotations

import datetime as dt

import pytest

from restock.functions.columns import forecast_columns
from restock.operators import replenish

START = dt.date(2024, 1, 1)


def day(number):
    return START + dt.timedelta(days=number)


def order_lines(spark, rows):
    at = [(i, dt.datetime(2024, 1, 1, 9) + dt.timedelta(days=number), sku, "p", price, qty) for i, (sku, number, qty, price) in enumerate(rows)]
    return spark.createDataFrame(at, "order_id long, timestamp timestamp_ntz, sku_id long, sku string, price double, qty long")


def forecasts(spark, rows):
    return spark.createDataFrame([(sku, day(number), *[value] * 9) for sku, number, value in rows],
                                 "sku_id long, day date, " + ", ".join(f"{name} double" for name in forecast_columns()))


def requests(spark, rows):
    made = [(i, 1, sku, 2, 7, 0.5, dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=number)) for i, (sku, number, hour) in enumerate(rows)]
    return spark.createDataFrame(made, "request_id long, line_no int, sku_id long, stock long, horizon_days int, "
                                       "confidence_level double, requested_at timestamp_ntz")


def test_requests_take_the_forecasts_last_published_before_their_date(spark):
    table = forecasts(spark, [(1, 3, 30.0), (2, 3, 31.0), (1, 6, 60.0)])
    asked = requests(spark, [(1, 3, 0), (1, 4, 0), (1, 6, 23), (1, 7, 0), (2, 7, 0), (1, 40, 5), (9, 5, 1)])
    found = replenish.advise_as_of(asked, table).orderBy("request_id").collect()
    assert [(row.forecast_day and (row.forecast_day - START).days, row.forecast, row.order_quantity) for row in found] == [
        (None, None, 0), (3, 30.0, 28), (3, 30.0, 28), (6, 60.0, 58), (6, None, 0), (6, 60.0, 58), (3, None, 0)]
    repeated = replenish.advise_as_of(asked.union(asked), table)
    assert repeated.count() == 14
    assert replenish.advise_as_of(asked, table.limit(0)).where("forecast IS NOT NULL").count() == 0
