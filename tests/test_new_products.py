"""The model for new products against rows worked out in plain Python and against an exact fit of all rows at once."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import numpy as np
import pytest

from restock.operators import pooled_fit

HORIZONS = (7, 14, 21)


def expected_rows(lines):
    """(product, age) -> inputs and targets, straight from the definition."""
    dated = [(row.sku_id, row.timestamp.date(), row.qty or 0) for row in lines if row.sku_id is not None and row.timestamp is not None]
    start, end = min(day for _, day, _ in dated), max(day for _, day, _ in dated)
    first, units = {}, Counter()
    for sku, day, qty in dated:
        first[sku] = min(day, first.get(sku, day))
        units[sku, day] += qty
    out = {}
    for sku, since in first.items():
        if (since - start).days < 21:
            continue
        for age in range(7, 42):
            day = since + dt.timedelta(age - 1)
            if day > end:
                break
            sold = [units[sku, since + dt.timedelta(i)] for i in range(age + 21)]
            ahead = [sum(sold[age:age + h]) if day + dt.timedelta(h) <= end else None for h in HORIZONS]
            out[sku, age] = (sum(sold[age - 7:age]) / 7, sum(sold[:age]) / age, *ahead)
    return out


def test_constant_and_equal_inputs(spark):
    # All targets 0; an input that is always 0; and two equal inputs, whose weights aren't unique.
    rows = spark.createDataFrame([(0.0, float(i), float(i), 0, 3 * i + 1) for i in range(40)], "a double, b double, c double, none long, line long")
    for m in pooled_fit.fit_pooled(rows, ["a", "b", "c"], ["none", "line"], [0.1, 0.9]):
        assert m.done and m.loss < 1e-6
