"""Figures worked out by hand: purchases within a budget, losses while out of stock, replayed purchases."""

from __future__ import annotations

import datetime as dt

import pytest

from restock.operators import budget, shortages, stocking_replay
from restock.sources.tables import FORECASTS, ORDER_LINES, STOCK_READINGS

START = dt.datetime(2024, 1, 1, 12)  # a Monday


def at(day, hours=0):
    return START + dt.timedelta(days=day, hours=hours)


def order_lines(spark, rows):
    return spark.createDataFrame([(i, at(day), sku, "p", price, qty, at(day)) for i, (day, sku, price, qty) in enumerate(rows)], ORDER_LINES)


def stock_counts(spark, rows):
    return spark.createDataFrame([(i, sku, when, when, stock) for i, (sku, when, stock) in enumerate(rows)], STOCK_READINGS)


def test_the_budget_sets_one_level_for_all(spark):
    forecasts = spark.createDataFrame([(sku, START.date(), *[None, None, 10.0, None, None, 50.0, None, None, 90.0]) for sku in (1, 2)], FORECASTS)
    readings = stock_counts(spark, [(1, START, 0), (2, START, 40), (3, START, 0)])
    lines = order_lines(spark, [(0, 1, 9.0, 1), (1, 1, 2.0, 1), (2, 1, float("nan"), 1), (0, 2, 4.0, 1)])

    def ordered(money):
        found = budget.orders_within_budget(readings, forecasts, lines, money).orderBy("sku_id").collect()
        return [tuple(row) for row in found]

    # At level v, product 1 needs 100 v units at 2 each, and product 2 those beyond 40, at 4 each.
    assert ordered(140) == [(1, 0.5, 50, 100.0), (2, 0.5, 10, 40.0)]
    assert ordered(139.99) == [(1, 0.49, 49, 98.0), (2, 0.49, 9, 36.0)]
    assert ordered(None) == [(1, 0.58, 58, 116.0), (2, 0.58, 18, 72.0)]  # half of 380
    assert ordered(0) == [(1, 0.0, 0, 0.0), (2, 0.0, 0, 0.0)]
    assert ordered(10_000)[0][1:3] == (0.9, 90)
    assert budget.orders_within_budget(readings.limit(0), forecasts, lines).count() == 0


def test_losses_of_every_stretch_without_stock(spark):
    lines = order_lines(spark, [(day, 1, 5.0 if day < 40 else 3.0, 2) for day in range(60)] + [(61, 1, 99.0, 1), (70, 2, None, 4)])
    readings = stock_counts(spark, [(1, at(10), 5), (1, at(60), 0), (1, at(61), -2), (1, at(62, 12), 0), (1, at(62, 12), 7), (1, at(90), 0),
                                    (2, at(100), 3), (2, at(20), None), (2, at(30), 0), (2, at(31), 1)])
    found = shortages.out_of_stock_losses(readings, lines).orderBy("sku_id", "started_at").collect()
    assert [tuple(row) for row in found] == [
        (1, at(60), at(62, 12), False, pytest.approx(5.0), 1, pytest.approx(12.0)),
        # From day 30 on 60 units were sold on dates up to 59, and one more on day 61.
        (1, at(90), at(100), True, pytest.approx(61 / 6), 0, pytest.approx(99 * 61 / 6)),
        (2, at(30), at(31), False, 0.0, 0, None)]
    assert shortages.out_of_stock_losses(readings.limit(0), lines).count() == 0


def test_replayed_purchases_follow_the_forecast(spark):
    # Weekly demands 1 to 11, then 8 and 3; the quantiles stand for the 2nd, 6th and 10th smallest of the 11 weeks before.
    demands = [*range(1, 12), 8, 3]
    lines = order_lines(spark, [(7 * week, 1, 1.0, units) for week, units in enumerate(demands)] + [(0, 2, 1.0, -4)])
    found = {(row.sku_id, row.quantile): tuple(row)[2:] for row in stocking_replay.replay_stocking(lines).collect()}
    assert found[1, 0.1] == (11, 5, 6, 1, 0.0)    # buys 2 and loses 6; buys 3 and sells them
    assert found[1, 0.5] == (11, 13, 2, 1, 2.0)   # buys 6 and loses 2; buys 7 and keeps 4
    assert found[1, 0.9] == (11, 18, 0, 0, 4.5)   # buys 10 and keeps 2; buys 8 and keeps 7
    assert all(found[2, q] == (0, 0, 0, 0, 0.0) for q in (0.1, 0.5, 0.9))
    assert stocking_replay.replay_stocking(lines.where("timestamp < '2024-03-01'")).count() == 0
