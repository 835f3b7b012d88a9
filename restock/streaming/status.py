"""Current status per order, kept as an upserted table.

Status rows are history: an order gets a new row each time its status changes,
and rows can arrive late. Each merge folds a batch of status rows into a table
keyed by order_id (in blocks of neighbouring ids, so a batch rewrites only the blocks of the
orders it carries). The newest status wins by changed_at, ties going to the
larger status_id, so a late older row never replaces a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock.functions.columns import SOLD_STATUSES
from restock.streaming.stores import KeyedTable, touched_partitions

STATUS_TABLE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
])


ORDER_BLOCK = 1_000_000


def order_block():
    """Partition of an order: its id divided by ``ORDER_BLOCK``, so a batch of recent orders touches few partitions."""
    return F.floor(F.col("order_id") / F.lit(ORDER_BLOCK)).cast("int")


def status_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, STATUS_TABLE, "bucket")


def merge_status(updates: DataFrame, path: str, batch_id: int | None = None) -> int:
    """Fold status rows into the table at ``path``; returns the batch id used.

    Rows with a NULL status are ignored. Passing the same ``batch_id`` again
    (say, a load date) makes a rerun of that load a no-op.
    """
    spark = updates.sparkSession
    table = status_table(spark, path)
    batch_id = table.next_batch_id() if batch_id is None else int(batch_id)
    if table.has_batch(batch_id):
        return batch_id
    known = updates.where(F.col("status_id").isNotNull() & F.col("order_id").isNotNull())
    incoming = (known.groupBy("order_id")
                .agg(F.max(F.struct("changed_at", "status_id")).alias("new"), F.count(F.lit(1)).alias("n_new"))
                .withColumn("bucket", order_block())
                .persist())
    try:
        parts = touched_partitions(incoming, "bucket")
        if not parts:
            return batch_id
        held = table.read(before_batch=batch_id, partitions=parts).select(
            "order_id", F.struct("changed_at", "status_id").alias("old"), F.col("n_rows").alias("n_old"))
        merged = incoming.drop("bucket").join(held, "order_id", "full_outer")
        best = F.greatest("new", "old")
        table.write(merged.select(
            "order_id", best.getField("status_id").alias("status_id"), best.getField("changed_at").alias("changed_at"),
            (F.coalesce("n_new", F.lit(0)) + F.coalesce("n_old", F.lit(0))).cast("long").alias("n_rows"),
            order_block().alias("bucket")), batch_id)
    finally:
        incoming.unpersist()
    return batch_id


def current_status(spark: SparkSession, path: str, sold_statuses: Sequence[int] = SOLD_STATUSES) -> DataFrame:
    rows = status_table(spark, path).read()
    return rows.select("order_id", "status_id", "changed_at",
                       F.col("status_id").isin(list(sold_statuses)).alias("sold"), "n_rows")
