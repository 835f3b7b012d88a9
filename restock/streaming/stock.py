"""Streams of stock readings: de-duplication, latest stock, hourly levels, low-stock checks.

Readings arrive out of order: some hours or days late, some re-sent later with
the same reading id and values, some repeated exactly. Each job reads the
readings as a file stream, and a restart from the checkpoint neither repeats nor
loses output. Hourly levels are windows under a watermark; the other jobs write
through ``foreachBatch`` into versioned stores keyed by batch id.

De-duplication against everything seen before uses a log of readings
partitioned by blocks of reading ids: the partition is a function of the id
alone, so copies always meet, and since ids are issued over time a batch is
compared with only the few recent blocks it touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from restock.operators.replenish import order_size, runs_low
from restock.session import ship_package
from restock.sources.tables import STOCK_READINGS
from restock.streaming.sources import file_stream, run_trigger
from restock.streaming.stores import AppendLog, KeyedTable, touched_partitions

READINGS_LOG = T.StructType([*STOCK_READINGS.fields, T.StructField("id_block", T.LongType())])
ID_BLOCK = 1_000_000
SKU_BLOCK = 100_000

LATEST_STOCK = T.StructType([
    T.StructField("sku_id", T.LongType()),
    T.StructField("reading_id", T.LongType()),
    T.StructField("read_at", T.TimestampNTZType()),
    T.StructField("stock", T.LongType()),
    T.StructField("n_readings", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
])

HOURLY_LEVELS = T.StructType([
    T.StructField("sku_id", T.LongType()),
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("min_stock", T.LongType()),
    T.StructField("max_stock", T.LongType()),
    T.StructField("last_stock", T.LongType()),
    T.StructField("n_readings", T.LongType()),
])

STOCK_CHECKS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("read_at", T.TimestampNTZType()),
    T.StructField("stock", T.LongType()),
    T.StructField("forecast", T.DoubleType()),
    T.StructField("order_quantity", T.LongType()),
    T.StructField("low_stock", T.BooleanType()),
    T.StructField("id_block", T.LongType()),
])

LATE_LIMIT_HOURS = 48
ID_BITS = 10  # 1,024 neighbouring reading ids share one row of state


def sku_block():
    """Partition of a product in the latest-stock table: its id divided by ``SKU_BLOCK``."""
    return F.floor(F.col("sku_id") / F.lit(SKU_BLOCK)).cast("int")


def id_block(reading_id=None):
    """Partition of a reading in the de-duplication logs: its id divided by ``ID_BLOCK``."""
    col = F.col("reading_id") if reading_id is None else reading_id
    return F.floor(col / F.lit(ID_BLOCK)).cast("long")


def first_copies(readings: DataFrame, key: tuple[str, ...] = ("reading_id",)) -> DataFrame:
    """One row per ``key``: the copy that arrived first (ties: smallest stock, product and time, NULL first)."""
    values = [c for c in ("arrived_at", "stock", "sku_id", "read_at", "reading_id") if c not in key]
    best = readings.groupBy(*key).agg(F.min(F.struct(*values)).alias("r"))
    out = best.select(*key, *[F.col(f"r.{c}").alias(c) for c in values])
    return out.select(*STOCK_READINGS.fieldNames()).withColumn("id_block", id_block())


def new_readings(batch: DataFrame, log: AppendLog, batch_id: int,
                 key: tuple[str, ...] = ("reading_id",)) -> DataFrame:
    """Readings (one per ``key``) of ``batch`` never stored before, appended to ``log`` once.

    Returns them, cached; the caller unpersists. On a replay of ``batch_id`` the
    same rows come back, since the comparison only looks at versions written by
    earlier batches.
    """
    firsts = first_copies(batch, key).persist()
    try:
        blocks = touched_partitions(firsts, "id_block")
        seen = log.read(before_batch=batch_id, partitions=blocks).select(*key)
        fresh = firsts.join(seen, list(key), "left_anti").persist()
        fresh.count()
    finally:
        firsts.unpersist()
    log.write(fresh, batch_id)
    return fresh


def _readings_stream(spark: SparkSession, folder: str, pattern: str | None, max_files: int | None) -> DataFrame:
    return file_stream(spark, folder, STOCK_READINGS, pattern, max_files)


def start_dedup_stream(spark: SparkSession, folder: str, log_path: str, checkpoint_path: str,
                       pattern: str | None = None, max_files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append each reading once, as first arrived, to the log at ``log_path``."""
    log = AppendLog(spark, log_path, READINGS_LOG, "id_block")

    def handle(df: DataFrame, batch_id: int) -> None:
        new_readings(df, log, batch_id).unpersist()

    return (_readings_stream(spark, folder, pattern, max_files_per_trigger).writeStream
            .foreachBatch(handle).option("checkpointLocation", checkpoint_path)
            .trigger(**run_trigger(trigger)).start())


def deduplicated_readings(spark: SparkSession, log_path: str) -> DataFrame:
    return AppendLog(spark, log_path, READINGS_LOG, "id_block").read().drop("id_block")


def start_latest_stock_stream(spark: SparkSession, folder: str, store_path: str, checkpoint_path: str,
                              pattern: str | None = None,
                              max_files_per_trigger: int | None = None,
                              trigger: dict | None = None) -> StreamingQuery:
    """Upsert the latest count per product; a late reading never replaces a newer one.

    Of rows with the same product, time and reading id the first to arrive stays, then
    the smaller stock. The table is keyed by sku_id in blocks of neighbouring ids, so it
    has more blocks as products are added; a batch rewrites only those it touches.
    """
    seen = AppendLog(spark, f"{store_path}/_seen", READINGS_LOG, "id_block")
    table = KeyedTable(spark, f"{store_path}/latest", LATEST_STOCK, "bucket")

    def handle(df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        counted = df.where(F.col("stock").isNotNull())
        # Readings new to each product, for the distinct count; the latest reading is a
        # max, which repeated copies cannot change.
        fresh = new_readings(counted, seen, batch_id, key=("sku_id", "reading_id"))
        arrived = -F.unix_micros(F.col("arrived_at").cast("timestamp"))
        best = (counted.groupBy("sku_id")
                .agg(F.max(F.struct("read_at", "reading_id", arrived.alias("early"), (-F.col("stock")).alias("low"), "stock"))
                     .alias("best"))
                .withColumn("best", F.struct("best.read_at", "best.reading_id", "best.stock")))
        counts = fresh.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n_new"))
        agg = (best.join(counts, "sku_id", "left")
               .withColumn("bucket", sku_block())
               .persist())
        parts = touched_partitions(agg, "bucket")
        if parts:
            current = table.read(before_batch=batch_id, partitions=parts).select(
                "sku_id", F.struct("read_at", "reading_id", "stock").alias("held"),
                F.col("n_readings").alias("n_held"))
            merged = agg.drop("bucket").join(current, "sku_id", "full_outer")
            newer = F.struct("best.read_at", "best.reading_id") > F.struct("held.read_at", "held.reading_id")
            latest = F.when(F.col("held").isNull() | newer, F.col("best")).otherwise(F.col("held"))
            table.write(merged.select(
                "sku_id", latest.getField("reading_id").alias("reading_id"),
                latest.getField("read_at").alias("read_at"), latest.getField("stock").alias("stock"),
                (F.coalesce("n_new", F.lit(0)) + F.coalesce("n_held", F.lit(0))).cast("long").alias("n_readings"),
                sku_block().alias("bucket")), batch_id)
        agg.unpersist()
        fresh.unpersist()

    return (_readings_stream(spark, folder, pattern, max_files_per_trigger).writeStream
            .foreachBatch(handle).option("checkpointLocation", checkpoint_path)
            .trigger(**run_trigger(trigger)).start())


def latest_stock(spark: SparkSession, store_path: str) -> DataFrame:
    return KeyedTable(spark, f"{store_path}/latest", LATEST_STOCK, "bucket").read().drop("bucket")


def clock_micros(moment: Column) -> Column:
    """A wall-clock moment as microseconds since 1970, without a time zone on the way: where clocks change, local hours are skipped or repeat."""
    minutes = F.unix_date(F.to_date(moment)).cast("long") * 1440 + F.hour(moment) * 60 + F.minute(moment)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), moment) * 1_000_000).cast("long")


def _first_seen(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The readings of one group of neighbouring ids that no earlier batch held, each as it first arrived; the state has a bit for each id."""
    firsts = None
    for chunk in chunks:
        rows = chunk if firsts is None else pd.concat([firsts, chunk])
        firsts = rows.sort_values(["reading_id", "arrived", "stock", "sku_id", "taken"]).drop_duplicates("reading_id")
    seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(1 << ID_BITS, np.uint8)
    place = firsts["reading_id"].to_numpy() & ((1 << ID_BITS) - 1)
    new = seen[place] == 0
    seen[place] = 1
    state.update((np.packbits(seen).tobytes(),))
    yield firsts.loc[new, ["reading_id", "sku_id", "taken", "stock"]]


def start_hourly_levels_stream(spark: SparkSession, folder: str, store_path: str, pattern: str | None = None,
                               late_limit_hours: int = LATE_LIMIT_HOURS, max_files_per_trigger: int | None = None,
                               trigger: dict | None = None) -> StreamingQuery:
    """Append each hour's levels per product once the hour is final.

    Readings without a count or more than ``late_limit_hours`` late are dropped, and each
    reading counts once, as it first arrived. Spark's state holds one bit for each reading
    seen and the levels of the hours still open, so a batch touches only the ids and hours
    of its own readings. An hour is final when a reading has been taken
    ``late_limit_hours`` after its end. Readings must come in order of arrival, and none
    may be dated after its arrival: it would close hours too early.
    """
    ship_package(spark)
    limit = f"{int(late_limit_hours)} hours"
    in_time = F.col("arrived_at") - F.col("read_at") <= F.expr(f"INTERVAL {limit}")
    counted = (_readings_stream(spark, folder, pattern, max_files_per_trigger).where(F.col("stock").isNotNull() & in_time)
               .select("reading_id", "sku_id", "stock", clock_micros(F.col("read_at")).alias("taken"),
                       clock_micros(F.col("arrived_at")).alias("arrived"), F.shiftright("reading_id", ID_BITS).alias("id_group")))
    firsts = counted.groupBy("id_group").applyInPandasWithState(
        _first_seen, "reading_id long, sku_id long, taken long, stock long", "seen binary", "append", GroupStateTimeout.NoTimeout)
    levels = (firsts.withColumn("moment", F.timestamp_micros("taken")).withWatermark("moment", limit)
              .groupBy("sku_id", F.window("moment", "1 hour"))
              .agg(F.min("stock").alias("min_stock"), F.max("stock").alias("max_stock"),
                   F.max_by("stock", F.struct("taken", "reading_id")).alias("last_stock"), F.count("*").alias("n_readings")))
    return (levels.select("sku_id", _hour_start("window"), "min_stock", "max_stock", "last_stock", "n_readings")
            .writeStream.format("parquet").outputMode("append").option("path", f"{store_path}/final")
            .option("checkpointLocation", f"{store_path}/checkpoint").trigger(**run_trigger(trigger)).start())


def _hour_start(window: str) -> Column:
    """The wall-clock start of an hourly window."""
    hours = (F.unix_seconds(F.col(f"{window}.start")) / 3600).cast("int")
    return (F.expr("TIMESTAMP_NTZ'1970-01-01'") + F.make_dt_interval(hours=hours)).alias("hour_start")


def final_hourly_levels(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(HOURLY_LEVELS).parquet(f"{store_path}/final")


def open_hourly_levels(spark: SparkSession, store_path: str) -> DataFrame:
    """The hours that late readings can still join, as far as their readings have arrived: what the stream's state holds."""
    state = spark.read.format("statestore").load(f"{store_path}/checkpoint")
    return state.select("key.sku_id", _hour_start("key.window"), F.col("value.min").alias("min_stock"), F.col("value.max").alias("max_stock"),
                        F.col("value.valueWithExtremumOrdering").alias("last_stock"), F.col("value.count").alias("n_readings"))


def hourly_levels_so_far(spark: SparkSession, store_path: str) -> DataFrame:
    """The final hours and the open ones."""
    return final_hourly_levels(spark, store_path).union(open_hourly_levels(spark, store_path))


def start_stock_monitor(spark: SparkSession, folder: str, forecasts_source, out_path: str, checkpoint_path: str,
                        pattern: str | None = None, forecast_col: str = "pred_7d_q10",
                        max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Check each new reading against the product's current forecast; the default trigger is hourly.

    ``forecasts_source`` is a function returning the current latest-forecast-per-product
    table, called once per batch so newly published forecasts are picked up. All
    checks go to ``<out_path>/checks``; low-stock rows also to ``<out_path>/alerts``.
    """
    seen = AppendLog(spark, f"{out_path}/_seen", READINGS_LOG, "id_block")
    checks = AppendLog(spark, f"{out_path}/checks", STOCK_CHECKS, "id_block")
    alerts = AppendLog(spark, f"{out_path}/alerts", STOCK_CHECKS, "id_block")

    def handle(df: DataFrame, batch_id: int) -> None:
        fresh = new_readings(df.where(F.col("stock").isNotNull()), seen, batch_id)
        current = forecasts_source().select("sku_id", F.col(forecast_col).alias("forecast"))
        rows = fresh.join(current, "sku_id", "left").select(
            "reading_id", "sku_id", "read_at", "stock", "forecast",
            order_size(F.col("forecast"), F.col("stock")).alias("order_quantity"),
            runs_low(F.col("forecast"), F.col("stock")).alias("low_stock"), "id_block").persist()
        checks.write(rows, batch_id)
        alerts.write(rows.where("low_stock"), batch_id)
        rows.unpersist()
        fresh.unpersist()

    trig = trigger if trigger else {"processingTime": "1 hour"}
    return (_readings_stream(spark, folder, pattern, max_files_per_trigger).writeStream
            .foreachBatch(handle).option("checkpointLocation", checkpoint_path).trigger(**trig).start())


def stock_checks(spark: SparkSession, out_path: str, alerts_only: bool = False) -> DataFrame:
    name = "alerts" if alerts_only else "checks"
    return AppendLog(spark, f"{out_path}/{name}", STOCK_CHECKS, "id_block").read().drop("id_block")
