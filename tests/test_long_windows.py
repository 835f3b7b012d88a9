"""Quantiles over long windows equal Spark's percentile over the same rows, without a column for each day."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from restock.operators.features import FeatureSpec, add_feature_columns, feature_columns


@pytest.mark.parametrize("days", [30, 31, 60, 365])
def test_quantiles_equal_percentile(spark, days):
    random = np.random.default_rng(days)
    rows = [(sku, dt.date(2023, 1, 1) + dt.timedelta(days=day), int(random.integers(-2, 9)) if random.random() < share else 0)
            for sku, share in ((1, 0.2), (2, 0.9), (3, 0.0)) for day in range(400)]
    panel = spark.createDataFrame(rows, "sku_id long, day date, qty long")
    specs = {f"q{p}": FeatureSpec("qty", days, "quantile", p) for p in (0, 10, 50, 90, 100)}
    found = add_feature_columns(panel, specs)
    frame = Window.partitionBy("sku_id").orderBy("day").rowsBetween(1 - days, 0)
    alone = [column.alias(f"alone_{name}") for name, column in zip(specs, feature_columns(specs))]
    exact = panel.select("sku_id", "day", F.count("*").over(frame).alias("n"), *alone,
                         *[F.percentile("qty", F.lit(spec.percent / 100)).over(frame).alias(f"exact_{name}") for name, spec in specs.items()])
    compared = found.join(exact, ["sku_id", "day"]).collect()
    assert len(compared) == 1200
    for row in compared:
        for name in specs:
            expected = pytest.approx(row[f"exact_{name}"], abs=1e-9) if row.n == days else None
            assert row[name] == expected and row[f"alone_{name}"] == expected, (row.sku_id, row.day, name)
    assert ("lag(" in found._jdf.queryExecution().optimizedPlan().toString()) == (days <= 30)
