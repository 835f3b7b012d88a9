"""Properties of the panel and features on generated order lines (made up by Hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from restock.operators import features, panel
from restock.sources.tables import ORDER_LINES

START = dt.datetime(2024, 1, 1, 8, 0)

line = st.tuples(st.integers(1, 4), st.integers(0, 20), st.one_of(st.none(), st.integers(-3, 9)))


def to_lines(spark, rows):
    data = [(i, START + dt.timedelta(days=d, minutes=i), sku, f"p{sku}", 1.5, qty, START)
            for i, (sku, d, qty) in enumerate(rows)]
    return spark.createDataFrame(data, ORDER_LINES)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_panel_conserves_units_and_is_gap_free(spark, rows):
    p = panel.quantity_panel(to_lines(spark, rows))
    total = sum(q for _, _, q in rows if q is not None)
    assert p.agg(F.coalesce(F.sum("qty"), F.lit(0))).first()[0] == total
    days = max(d for _, d, _ in rows) - min(d for _, d, _ in rows) + 1
    assert p.count() == days * len({s for s, _, _ in rows})


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_features_ignore_row_order_and_partitioning(spark, rows):
    lines = to_lines(spark, rows)
    a = features.feature_set(panel.quantity_panel(lines))
    b = features.feature_set(panel.quantity_panel(lines.orderBy(F.rand(7)).repartition(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=30), st.lists(line, min_size=1, max_size=10))
def test_features_ignore_later_rows(spark, rows, later):
    """Lines dated after the history leave the features of every earlier date unchanged."""
    last = max(d for _, d, _ in rows)
    shifted = [(sku, last + 1 + d, qty) for sku, d, qty in later]
    skus = {s for s, _, _ in rows}
    before = features.feature_set(panel.quantity_panel(to_lines(spark, rows)))
    after = features.feature_set(panel.quantity_panel(to_lines(spark, rows + [(s, last, 0) for s in skus] + shifted)))
    cutoff = (START + dt.timedelta(days=last)).date()
    old = after.where(F.col("day") <= F.lit(cutoff)).where(F.col("sku_id").isin(list(skus)))
    assert before.exceptAll(old).count() == 0 and old.exceptAll(before).count() == 0
