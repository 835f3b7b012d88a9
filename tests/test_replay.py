"""The backtest: what was loaded after an origin has no part in its forecasts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from restock.session import ensure_checkpoint_dir

START = dt.datetime(2024, 1, 1)


def order_lines(spark, rows):
    at = lambda day: START + dt.timedelta(days=day)
    return spark.createDataFrame([(at(day), sku, qty, at(loaded)) for sku, day, qty, loaded in rows],
                                 "timestamp timestamp_ntz, sku_id long, qty long, loaded_at timestamp_ntz")


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)
        getConf = staticmethod(dict)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(Session)
