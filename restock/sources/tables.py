"""The service's raw input tables and how to read them.

Each table is a Parquet dataset named ``<name>.parquet`` inside a tables folder.
Reads use an explicit schema, so a scan never samples files to infer types and
Catalyst can prune columns and push filters straight into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from restock.functions.columns import forecast_columns

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

ORDER_STATUS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

ORDER_FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("qty", T.StringType()),
])

STOCK_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("read_at", T.TimestampNTZType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("stock", T.LongType()),
])

STOCK_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("stock", T.LongType()),
    T.StructField("horizon_days", T.IntegerType()),
    T.StructField("confidence_level", T.DoubleType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

FORECASTS = T.StructType(
    [T.StructField("sku_id", T.LongType()), T.StructField("day", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in forecast_columns()]
)

SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "order_status": ORDER_STATUS,
    "order_feed": ORDER_FEED,
    "stock_readings": STOCK_READINGS,
    "stock_requests": STOCK_REQUESTS,
    "forecast_upload": FORECASTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from a tables folder with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
