"""Idempotent loading of CSV export rows into the order-lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock.sources import feed
from restock.streaming.stores import AppendLog, touched_partitions

INGESTED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.LongType()),
    T.StructField("file_day", T.DateType()),
])

QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("file_day", T.DateType()),
])


def ingest_feed(rows: DataFrame, lines_path: str, quarantine_path: str, batch_id: int | None = None) -> int:
    """Parse export rows and append new lines and new quarantined rows; returns the batch id used.

    A (file_name, line_no) already stored is not added again, so loading the same
    file twice adds nothing. Only the export days present in ``rows`` are read
    back to check for repeats.
    """
    spark: SparkSession = rows.sparkSession
    lines_log = AppendLog(spark, lines_path, INGESTED, "file_day")
    quarantine_log = AppendLog(spark, quarantine_path, QUARANTINE, "file_day")
    if batch_id is None:
        batch_id = max(lines_log.next_batch_id(), quarantine_log.next_batch_id())
    day = feed.file_day(F.col("file_name"))
    parsed = feed.parse_feed(rows).withColumn("file_day", day).persist()
    try:
        days = touched_partitions(parsed, "file_day")
        keys = ["file_name", "line_no"]
        good = feed.parsed_lines(parsed).withColumn("file_day", day)
        seen = lines_log.read(before_batch=batch_id, partitions=days).select(*keys)
        lines_log.write(good.join(seen, keys, "left_anti"), batch_id)
        bad = feed.quarantined(parsed).withColumn("file_day", day)
        seen_bad = quarantine_log.read(before_batch=batch_id, partitions=days).select(*keys)
        quarantine_log.write(bad.join(seen_bad, keys, "left_anti"), batch_id)
    finally:
        parsed.unpersist()
    return batch_id


def ingested_lines(spark: SparkSession, lines_path: str) -> DataFrame:
    return AppendLog(spark, lines_path, INGESTED, "file_day").read().drop("file_day")


def quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return AppendLog(spark, quarantine_path, QUARANTINE, "file_day").read().drop("file_day")
