"""Keep a stored product-by-day sales table current as order lines arrive.

Order lines are read as a stream in arrival (load) order. Each micro-batch is
reduced to partial sums per (product, order date), then merged into the stored
table: only the order dates the batch touches are read back and rewritten, so a
late line updates the row of its order date however late it arrives, and the
cost of a batch follows the number of dates it touches, not the table size.
The stored table is a :class:`~restock.streaming.stores.KeyedTable` partitioned
by day, versioned by batch id, so a replayed batch is applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from restock.sources.tables import ORDER_LINES
from restock.streaming.sources import file_stream, run_trigger
from restock.streaming.stores import KeyedTable, touched_partitions

PANEL_STORE = T.StructType([
    T.StructField("sku_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("qty", T.LongType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("last_loaded_at", T.TimestampNTZType()),
])


def _add(a, b):
    """Sum of two nullable partial sums: NULL only when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def daily_sums(lines: DataFrame) -> DataFrame:
    """Per (sku_id, order date): units, lines and the latest load time of the lines."""
    dated = lines.where(F.col("sku_id").isNotNull() & F.col("timestamp").isNotNull())
    return dated.groupBy("sku_id", F.to_date("timestamp").alias("day")).agg(
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("n_lines"),
        F.max("loaded_at").alias("last_loaded_at"))


def merge_panel_batch(batch: DataFrame, store: KeyedTable, batch_id: int) -> None:
    """Fold one batch of order lines into the stored daily table (once per batch id)."""
    if store.has_batch(batch_id):
        return
    deltas = daily_sums(batch).persist()
    try:
        days = touched_partitions(deltas, "day")
        if not days:
            return
        current = store.read(before_batch=batch_id, partitions=days).alias("c")
        d = deltas.alias("d")
        merged = current.join(d, ["sku_id", "day"], "full_outer").select(
            "sku_id", "day",
            _add(F.col("c.qty"), F.col("d.qty")).cast("long").alias("qty"),
            _add(F.col("c.n_lines"), F.col("d.n_lines")).cast("long").alias("n_lines"),
            F.greatest(F.col("c.last_loaded_at"), F.col("d.last_loaded_at")).alias("last_loaded_at"))
        store.write(merged, batch_id)
    finally:
        deltas.unpersist()


def start_panel_stream(spark: SparkSession, source_folder: str, store_path: str, checkpoint_path: str,
                       pattern: str | None = None, max_files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start the incremental daily-table job; resumes from ``checkpoint_path`` after a stop."""
    store = KeyedTable(spark, store_path, PANEL_STORE, "day")
    lines = file_stream(spark, source_folder, ORDER_LINES, pattern, max_files_per_trigger)
    return (lines.writeStream
            .foreachBatch(lambda df, batch_id: merge_panel_batch(df, store, batch_id))
            .option("checkpointLocation", checkpoint_path)
            .trigger(**run_trigger(trigger))
            .start())


def stored_panel(spark: SparkSession, store_path: str) -> DataFrame:
    return KeyedTable(spark, store_path, PANEL_STORE, "day").read()
