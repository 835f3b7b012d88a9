"""Plan shape: Python runs only in the grouped fit; features need one product exchange."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F
from restock.operators import panel
from restock.operators.forecasts import future_sales
from restock.plans import features, forecasts, panels, replenishment

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_other_than_the_fit_stay_in_the_jvm(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for job in (panels.daily_sales_panel, features.training_set, forecasts.loss_grid,
                forecasts.missed_profit_report, replenishment.purchase_advice):
        plan = plan_of(job(spark, tables))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


@pytest.fixture()
def no_broadcast(spark):
    """Small test tables are planned like tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def exchanges(df) -> list[str]:
    """The shuffles that rows pass through, without those of scalar subqueries."""
    plan = plan_of(df).split("+- == Initial Plan ==")[0]
    return re.findall(r"Exchange ((?:hash|range)partitioning\([^)]*\))", plan.split("Subqueries")[0])


def test_the_dense_panel_is_filled_after_one_shuffle_by_product(spark, data_root, no_broadcast):
    tables = os.path.join(data_root, "sf0.001")
    for job in (panels.daily_sales_panel, features.feature_set, features.training_set):
        plan = plan_of(job(spark, tables))
        assert "Join" not in plan, job.__name__
        # One for the daily sums, which are added up before it, and one by product.
        found = [re.sub(r"#\d+L?", "", keys) for keys in exchanges(job(spark, tables))]
        assert found == ["hashpartitioning(sku_id, 8)", "hashpartitioning(sku_id, day, 8)"], (job.__name__, found)


def test_realised_sales_take_one_row_for_each_end(spark):
    keys = spark.sql("SELECT 1L AS sku_id, DATE'2024-01-01' AS day")
    lines = spark.sql("SELECT 1L AS sku_id, TIMESTAMP_NTZ'2024-01-02' AS timestamp, 2L AS qty, 1D AS price")
    sold = future_sales(keys, lines, [7, 365])
    plan = sold._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "explode([0,7,365])" in plan
    assert tuple(sold.first())[2:] == (2, 2)


def test_copies_of_a_best_seller_are_made_in_many_tasks(spark, no_broadcast):
    # Product 1 is sold at 40 prices, the others at one each.
    lines = spark.range(400).selectExpr(
        "id AS order_id", "TIMESTAMP_NTZ'2024-01-01' + make_dt_interval(int(id % 50)) AS timestamp", "IF(id < 360, 1, id) AS sku_id",
        "'Tea' AS sku", "IF(id < 360, id % 40, 1) + 0.5D AS price", "1L AS qty", "TIMESTAMP_NTZ'2024-03-01' AS loaded_at")
    split, whole = panel.training_panel(lines, rows_per_part=1000), panel.training_panel(lines)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
    tasks = [rows.where("sku_id = 1").groupBy(F.spark_partition_id()).count().collect() for rows in (split, whole)]
    assert len(tasks[0]) >= 6 and len(tasks[1]) == 1
    assert sum(row["count"] for row in tasks[0]) == 200 * 40  # 200 pairs of a day and a price were sold


def test_features_of_whole_numbers_cost_the_same_for_any_window(spark, data_root):
    plan = plan_of(features.training_set(spark, os.path.join(data_root, "sf0.001")))
    # A frame of several rows would be added up again for every row.
    assert "lag(" in plan and not re.search(r"RowFrame, -\d+, currentrow", plan)


def test_sold_units_are_spread_over_the_calendar_after_the_last_shuffle(spark, data_root, no_broadcast):
    plan = plan_of(panels.sold_units_panel(spark, os.path.join(data_root, "sf0.001")))
    assert "Exchange hashpartitioning" not in plan.split("Generate explode")[0]
