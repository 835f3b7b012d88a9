"""Small exact cases: panels, windows, split, fit, scoring, missed profit, replenishment."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from restock.functions.columns import forecast_columns, quantile_label
from restock.operators import features, panel, replenish
from restock.sources.tables import ORDER_LINES, ORDER_STATUS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


LINES = [
    (1, ts("2024-01-01 09:00"), 1, "pen", 10.0, 2),
    (2, ts("2024-01-01 15:00"), 1, "pen", 10.0, 3),
    (3, ts("2024-01-03 10:00"), 2, "ink", 4.0, 1),
    (4, ts("2024-01-03 11:00"), 1, "pen", 10.0, 4),
]
STATUS = [(1, 1), (2, 2), (3, 4), (4, 5)]
FIFTH = (5, ts("2024-01-03 12:00"), 1, "pen", 12.0, 1)


def lines_df(spark, rows):
    loaded = [(*r, r[1]) for r in rows]
    return spark.createDataFrame(loaded, ORDER_LINES)


def status_df(spark, rows):
    return spark.createDataFrame([(o, s, ts("2024-01-04 00:00")) for o, s in rows], ORDER_STATUS)


def by_key(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple(str(v) for v in r))


def test_status_filtered_panel(spark):
    out = panel.sold_units_panel(lines_df(spark, LINES), status_df(spark, STATUS))
    assert by_key(out, "day", "sku_id", "qty") == [
        ("2024-01-01", 1, 2), ("2024-01-01", 2, 0), ("2024-01-03", 1, 4), ("2024-01-03", 2, 1)]
    fanned = panel.sold_units_panel(lines_df(spark, LINES + [FIFTH]), status_df(spark, STATUS + [(5, 1)]))
    assert fanned.count() == 6
    assert {r.qty for r in fanned.where("sku_id = 1 AND day = '2024-01-03'").collect()} == {5}


def test_training_panel_fans_out_per_catalog_entry(spark):
    out = panel.training_panel(lines_df(spark, LINES))
    assert by_key(out, "day", "sku_id", "qty") == [
        (dt.date(2024, 1, 1), 1, 5), (dt.date(2024, 1, 1), 2, 0), (dt.date(2024, 1, 2), 1, 0),
        (dt.date(2024, 1, 2), 2, 0), (dt.date(2024, 1, 3), 1, 4), (dt.date(2024, 1, 3), 2, 1)]
    assert out.where(F.col("sku").isNull() | F.col("price").isNull()).count() == 0
    assert panel.training_panel(lines_df(spark, LINES + [FIFTH])).count() == 11


def test_inference_panel_leaves_attributes_empty_without_sales(spark):
    out = panel.inference_panel(lines_df(spark, LINES + [FIFTH]))
    assert out.count() == 6
    jan2 = out.where("day = DATE'2024-01-02'").collect()
    assert all(r.sku is None and r.price is None and r.qty == 0 for r in jan2)


def test_default_panel_carries_name_and_price(spark):
    out = panel.daily_sales_panel(lines_df(spark, LINES + [FIFTH]))
    rows = {(r.sku_id, r.day.day): (r.sku, r.price, r.qty) for r in out.collect()}
    assert rows[(1, 2)] == ("pen", 10.0, 0)
    assert rows[(1, 3)] == ("pen", 10.0, 5)
    # Days before a product's first sale take its first known values.
    assert rows[(2, 1)] == ("ink", 4.0, 0)


WINDOW_QTY = [1, 5, 0, 4, 2, 9]


def window_panel(spark):
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(days=i), 1, q) for i, q in enumerate(WINDOW_QTY)]
    rows += [(start + dt.timedelta(days=i), 2, 100) for i in range(6)]
    return spark.createDataFrame(rows, "day date, sku_id long, qty long")


def column(df, name, sku=1):
    return [r[name] for r in df.where(F.col("sku_id") == sku).orderBy("day").collect()]


def test_rolling_windows(spark):
    p = window_panel(spark)
    specs = {"m": ("qty", 3, "avg", None), "q10": ("qty", 3, "quantile", 10),
             "q50": ("qty", 3, "quantile", 50), "q90": ("qty", 3, "quantile", 90)}
    out = features.add_features(p, specs)
    assert column(out, "m") == [None, None, 2, 3, 2, 5]
    assert [None if v is None else round(v, 9) for v in column(out, "q10")] == [None, None, 0.2, 0.8, 0.4, 2.4]
    assert [None if v is None else round(v, 9) for v in column(out, "q50")] == [None, None, 1, 4, 2, 4]
    assert [None if v is None else round(v, 9) for v in column(out, "q90")] == [None, None, 4.2, 4.8, 3.6, 8]
    # The second product's windows never see the first one's rows.
    assert column(out, "m", sku=2) == [None, None, 100, 100, 100, 100]


def test_forward_and_lagged_sums(spark):
    p = window_panel(spark)
    nxt = p.select("sku_id", "day", *features.target_columns({"n2": ("qty", 2)}))
    assert column(nxt, "n2") == [5, 4, 6, 11, None, None]
    prev = p.select("sku_id", "day", *features.lagged_sum_columns({"p3": ("qty", 3)}))
    assert column(prev, "p3") == [None, None, None, 6, 9, 6]


def test_unknown_feature_function_is_rejected():
    with pytest.raises(ValueError):
        features.FeatureSpec("qty", 7, "median")


@pytest.mark.parametrize("stock,forecast,qty,left,low", [
    (82, 657.0, 575, 0.0, True), (82, 106.0, 24, 0.0, True), (10, 10.0, 0, 0.0, True),
    (10, 10.2, 1, 0.0, True), (10, 7.5, 0, 2.5, False), (10, -2.0, 0, 12.0, False), (10, None, 0, 0.0, False),
])
def test_replenishment_rules(spark, stock, forecast, qty, left, low):
    df = spark.createDataFrame([(stock, forecast)], "stock long, forecast double")
    row = df.select(replenish.order_size(F.col("forecast"), F.col("stock")).alias("q"),
                    replenish.stock_left(F.col("forecast"), F.col("stock")).alias("l"),
                    replenish.runs_low(F.col("forecast"), F.col("stock")).alias("low")).first()
    assert (row.q, row.l, row.low) == (qty, pytest.approx(left), low)


def test_purchase_advice_uses_latest_forecast_and_defaults(spark):
    cols = forecast_columns()
    older = (1, dt.date(2024, 1, 1), *[1.0] * 9)
    newer = (1, dt.date(2024, 1, 8), *[float(i + 10) for i in range(9)])
    fc = spark.createDataFrame([older, newer], "sku_id long, day date, " + ", ".join(f"{c} double" for c in cols))
    req = spark.createDataFrame(
        [(1, 1, 1, None, None, None, ts("2024-01-09 00:00")), (1, 2, 1, 5, 14, 0.9, ts("2024-01-09 00:00")),
         (1, 3, 2, 5, 7, 0.5, ts("2024-01-09 00:00")), (1, 4, 1, 5, 10, 0.5, ts("2024-01-09 00:00"))],
        "request_id long, line_no int, sku_id long, stock long, horizon_days int, confidence_level double, "
        "requested_at timestamp_ntz")
    out = {r.line_no: r for r in replenish.advise(req, fc).collect()}
    assert out[1].forecast == 10.0 and out[1].stock == 0 and out[1].order_quantity == 10
    assert out[2].forecast == 17.0 and out[2].order_quantity == 12
    assert out[3].forecast is None and out[3].order_quantity == 0 and out[3].low_stock is False
    assert out[4].forecast is None


def test_quantile_names_round_and_reject_collisions():
    assert quantile_label(0.29) == 29 and quantile_label(0.57) == 57
    with pytest.raises(ValueError):
        quantile_label(0.255)
    with pytest.raises(ValueError):
        forecast_columns(horizons=(7, 7))
