"""Stretches in which a product was out of stock, and the profit missed in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.expressions import nan_to_null


def _changes(counts: DataFrame, *within: str) -> DataFrame:
    """The counts at which a product runs out or is stocked again, and the first one, among those that agree in ``within``."""
    before = F.lag("out").over(Window.partitionBy("sku_id", *within).orderBy("read_at"))
    return counts.withColumn("before", before).where("before IS NULL OR before <> out").drop("before")


def out_of_stock_stretches(readings: DataFrame) -> DataFrame:
    """``sku_id, started_at, ended_at, still_out`` of every stretch without stock.

    A stretch lasts from the first count of 0 or less to the next one above, or to the latest count of
    all products. Of several counts at one moment the one with the largest reading id holds.
    Changes are found month by month first, so that few rows of an often counted product meet in one task.
    """
    counted = readings.where(F.col("stock").isNotNull())
    held = F.max(F.struct("reading_id", (-F.col("stock")).alias("less")))["less"]
    counts = (counted.groupBy("sku_id", "read_at").agg((held >= 0).alias("out"))
              .withColumn("month", F.trunc(F.to_date("read_at"), "month")))
    changes = _changes(_changes(counts, "month"))
    next_change = F.lead("read_at").over(Window.partitionBy("sku_id").orderBy("read_at"))
    return (changes.withColumn("next", next_change).where("out")
            .select("sku_id", F.col("read_at").alias("started_at"),
                    F.coalesce("next", counted.agg(F.max("read_at")).scalar()).alias("ended_at"),
                    F.col("next").isNull().alias("still_out")))


def sales_before(moments: DataFrame, lines: DataFrame) -> DataFrame:
    """Adds to ``moments`` (``sku_id``, ``at`` and others) the ``units`` that the product sold before, and the last ``price``.

    Running totals are kept within a date and over dates, so a best-seller's lines are spread by date.
    """
    price = nan_to_null("price")
    more = [name for name in moments.columns if name not in ("sku_id", "at")]
    sold = lines.where("sku_id IS NOT NULL AND timestamp IS NOT NULL").select(
        "sku_id", F.col("timestamp").alias("at"), F.coalesce("qty", F.lit(0)).alias("qty"),
        F.when(price.isNotNull(), F.struct(F.col("timestamp").alias("at"), price.alias("price"))).alias("priced"),
        F.lit(False).alias("asked"))
    rows = (sold.unionByName(moments.withColumn("asked", F.lit(True)), allowMissingColumns=True)
            .withColumn("day", F.to_date("at")))
    # At the same moment the question comes first: only earlier lines count.
    today = Window.partitionBy("sku_id", "day").orderBy("at", F.desc("asked")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("sku_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy("sku_id", "day").agg(F.sum("qty").alias("qty"), F.max("priced").alias("priced"))
            .select("sku_id", "day", F.sum("qty").over(earlier).alias("units_before"), F.max("priced").over(earlier).alias("priced_before")))
    answers = (rows.withColumn("units_today", F.sum("qty").over(today)).withColumn("priced_today", F.max("priced").over(today))
               .where("asked").join(days, ["sku_id", "day"]))
    units = F.coalesce("units_before", F.lit(0)) + F.coalesce("units_today", F.lit(0))
    return answers.select("sku_id", "at", *more, units.alias("units"), F.coalesce("priced_today", "priced_before")["price"].alias("price"))


def out_of_stock_losses(readings: DataFrame, lines: DataFrame, usual_days: int = 60) -> DataFrame:
    """For every stretch without stock, what usual demand would have brought beyond what was sold.

    Usual demand is the daily average of the ``usual_days`` dates before the stretch. Without an
    earlier price the missed profit is NULL.
    """
    day = F.to_date("started_at")
    asked = {"usual_from": F.date_sub(day, usual_days).cast("timestamp_ntz"), "usual_to": day.cast("timestamp_ntz"),
             "start": F.col("started_at"), "end": F.col("ended_at")}
    moments = out_of_stock_stretches(readings).select("*", F.inline(F.array(*[
        F.struct(at.alias("at"), F.lit(name).alias("what")) for name, at in asked.items()])))

    def at(what: str, value: str = "units"):
        return F.max(F.when(F.col("what") == what, F.col(value)))

    found = sales_before(moments, lines).groupBy("sku_id", "started_at", "ended_at", "still_out").agg(
        (at("usual_to") - at("usual_from")).alias("usual"), (at("end") - at("start")).alias("sold"), at("start", "price").alias("price"))
    days = F.expr("cast(cast(ended_at - started_at AS interval second) AS decimal(18, 6))").cast("double") / 86400
    return (found.withColumn("expected", F.col("usual") / usual_days * days)
            .select("sku_id", "started_at", "ended_at", "still_out", "expected", "sold",
                    (F.greatest(F.col("expected") - F.col("sold"), F.lit(0.0)) * F.col("price")).alias("missed_profit")))
