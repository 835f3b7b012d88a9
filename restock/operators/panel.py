"""Product-by-day sales tables (panels) and the product catalog.

A panel has one row per product and date of a contiguous calendar, with days
without sales filled with zero, so that row-based windows downstream mean
"N days". Building it costs one aggregation of the order lines (partial,
map-side first, so a product holding a large share of lines is reduced to one
row per day per task before any shuffle) and one shuffle of the daily sums by product;
each sum then generates the days up to the next one, without any join.

Presets:

* :func:`daily_sales_panel` (default): one row per (product, day), name and price
  carried forward. It is the input to features and models.
* :func:`inference_panel`: same rows, name and price only on days with sales.
* :func:`training_panel`: the fan-out variant in which a product with several
  (name, price) entries gets one copy of every row per entry.
* :func:`sold_units_panel`: the status-filtered warehouse table over observed
  dates, one row per catalog entry and date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.columns import SOLD_STATUSES
from restock.functions.expressions import nan_to_null
from restock.operators.calendar import explode_days, observed_calendar, span_bounds

PANEL_COLUMNS = ["day", "sku_id", "sku", "price", "qty"]
ROWS_PER_PART = 2_000_000


def clean_lines(lines: DataFrame) -> DataFrame:
    """Order lines with NaN prices turned into NULL."""
    return lines.withColumn("price", nan_to_null("price"))


def dated_lines(lines: DataFrame) -> DataFrame:
    """Lines that can be placed in a panel (product and time known), with their ``day``."""
    return (clean_lines(lines)
            .where(F.col("sku_id").isNotNull() & F.col("timestamp").isNotNull())
            .withColumn("day", F.to_date("timestamp")))


def _earliest(value: str):
    """Value of the day's earliest line carrying a non-null ``value``.

    Earliest by timestamp, then order id, then the smaller value itself; the min
    of a struct skips the NULL structs of lines without a value.
    """
    return F.min(F.when(F.col(value).isNotNull(),
                        F.struct(F.col("timestamp"), F.col("order_id"), F.col(value)))).getField(value)


def daily_product_sales(lines: DataFrame, attributes: bool = True) -> DataFrame:
    """Units per (sku_id, day), plus the day's first-seen name and price when ``attributes``."""
    aggs = [F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty")]
    if attributes:
        aggs += [_earliest("sku").alias("sku"), _earliest("price").alias("price")]
    return dated_lines(lines).groupBy("sku_id", "day").agg(*aggs)


def spread_products(products: DataFrame) -> DataFrame:
    """Range-partition a product list over the session's shuffle-partition count.

    A product list is tiny next to the grid generated from it and the window
    functions run over that grid. Adaptive execution would coalesce a hash
    shuffle of it into one partition (and drops a hash repartition that repeats
    the partitioning of its input), leaving the explode and the windows to a
    single task. An explicit range repartition is kept and never coalesced; it
    still clusters by product, so the per-product windows and grouped fits
    downstream need no further exchange when the daily sums are broadcast.
    """
    n = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return products.repartitionByRange(n, "sku_id")


def dense_panel(daily: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Every product of ``daily`` on every date between the first and last day of ``daily``; missing days get qty 0.

    ``daily`` has one row per product and day with sales. After one shuffle by product, each
    row adds the days up to the product's next one, so no calendar is joined and the filled panel
    is never shuffled. Columns named in ``carried`` go on until the next day that has
    a value, and from the first value back to the start; other columns are NULL on added days.
    """
    lo, hi = span_bounds(daily)
    by_day = Window.partitionBy("sku_id").orderBy("day")
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    attributes = [name for name in daily.columns if name not in ("sku_id", "day", "qty")]
    # An explicit number of partitions, as adaptive execution would squeeze these small rows and all that is made of them into few tasks.
    tasks = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = daily.repartition(tasks, "sku_id").select(
        "sku_id", "day", "qty", *attributes,
        F.when(F.row_number().over(by_day) == 1, lo).otherwise(F.col("day")).alias("_from"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), hi).alias("_to"),
        *[F.last(name, ignorenulls=True).over(upto).alias(f"_past_{name}") for name in carried],
        *[F.first(name, ignorenulls=True).over(whole).alias(f"_first_{name}") for name in carried])
    filled = rows.withColumnRenamed("day", "_sold_on").select("*", explode_days(F.col("_from"), F.col("_to")))
    sold = F.col("day") == F.col("_sold_on")

    def attribute(name: str) -> Column:
        if name not in carried:
            return F.when(sold, F.col(name))
        return F.when(F.col("day") >= F.col("_sold_on"), F.coalesce(f"_past_{name}", f"_first_{name}")).otherwise(F.col(f"_first_{name}"))

    return filled.select("sku_id", "day", F.when(sold, F.col("qty")).otherwise(0).cast("long").alias("qty"),
                         *[attribute(name).alias(name) for name in attributes])


def last_ready_day(lines: DataFrame, longest_horizon: int = 21) -> Column:
    """Latest date with all forward targets on the gap-free panel: last date minus the longest horizon.

    Every product of the panel spans the same calendar, so this holds for all of
    them; computed from the line dates alone, without the feature windows.
    """
    _, hi = span_bounds(dated_lines(lines).select("day"))
    return F.date_sub(hi, int(longest_horizon))


def quantity_panel(lines: DataFrame) -> DataFrame:
    """Gap-free panel of units only: (day, sku_id, qty). The input of the feature jobs."""
    return dense_panel(daily_product_sales(lines, attributes=False)).select("day", "sku_id", "qty")


def panel_tail(lines: DataFrame, days: int, attributes: bool = False) -> DataFrame:
    """The last ``days`` dates of the gap-free panel, for every product of the whole history.

    Features on the last date only need the longest window's rows, so the grid and
    the daily sums are cut to those dates before any window runs. Products and the
    calendar's last date still come from all lines, so dormant products keep a row.
    """
    dated = dated_lines(lines)
    lo, hi = span_bounds(dated.select("day"))
    start = F.greatest(lo, F.date_sub(hi, int(days) - 1))
    recent = dated.where(F.col("day") >= start)
    aggs = [F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty")]
    if attributes:
        aggs += [_earliest("sku").alias("sku"), _earliest("price").alias("price")]
    daily = recent.groupBy("sku_id", "day").agg(*aggs)
    products = spread_products(dated.select("sku_id").distinct())
    grid = products.select("sku_id", explode_days(start, hi))
    joined = grid.join(daily, ["sku_id", "day"], "left")
    return joined.withColumn("qty", F.coalesce(F.col("qty"), F.lit(0)).cast("long"))


def daily_sales_panel(lines: DataFrame) -> DataFrame:
    """Gap-free panel: one row per product and date, name and price carried forward.

    On days with lines, name and price are those of the day's earliest line that
    has them. Other days carry the latest earlier value forward; days before the
    first value take the first one.
    """
    return dense_panel(daily_product_sales(lines), carried=["sku", "price"]).select(*PANEL_COLUMNS)


def inference_panel(lines: DataFrame) -> DataFrame:
    """Panel with name and price only on days with lines; NULL elsewhere."""
    return dense_panel(daily_product_sales(lines)).select(*PANEL_COLUMNS)


def sku_catalog(lines: DataFrame) -> DataFrame:
    """Distinct (sku_id, sku, price) entries; NULL name or price is a value of its own."""
    return (clean_lines(lines).where(F.col("sku_id").isNotNull())
            .select("sku_id", "sku", "price").distinct())


def daily_sums_by_price(lines: DataFrame) -> DataFrame:
    """Units per (day, sku_id, sku, price) over lines where all four are known."""
    cleaned = clean_lines(lines).where(
        F.col("timestamp").isNotNull() & F.col("sku_id").isNotNull()
        & F.col("sku").isNotNull() & F.col("price").isNotNull())
    return (cleaned.groupBy(F.to_date("timestamp").alias("day"), "sku_id", "sku", "price")
            .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty")))


def training_panel(lines: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Panel with one copy of every product-day row per catalog entry of the product.

    Days with several (name, price) sums keep one row per sum; days without sales get
    one row with qty 0. Every row is then repeated per catalog entry, filling a
    missing name or price from the entry. With one entry per product this is a
    plain product-by-day panel.

    A product sold at many prices makes far more rows than it has lines. Its catalog is split
    into parts that make about ``rows_per_part`` rows each, and the parts go to different tasks.
    """
    sums = daily_sums_by_price(lines)
    daily = sums.groupBy("sku_id", "day").agg(F.sum("qty").alias("qty"), F.collect_list(F.struct("sku", "price", "qty")).alias("sold"))
    lo, hi = span_bounds(dated_lines(lines).select("day"))
    days = F.datediff(hi, lo) + 1
    catalog = (clean_lines(lines).where(F.col("sku_id").isNotNull())
               .groupBy("sku_id", F.col("sku").alias("c_sku"), F.col("price").alias("c_price")).agg(F.count("*").alias("n_lines")))
    # An entry has at most one sum for each of its lines and days.
    rows = days + F.sum(F.least("n_lines", days))
    parts = catalog.groupBy("sku_id").agg(
        F.least(F.ceil(F.count("*") * rows / rows_per_part), F.count("*")).cast("int").alias("parts"))
    entries = catalog.join(parts, "sku_id").select("sku_id", "c_sku", "c_price", F.pmod(F.hash("c_sku", "c_price"), "parts").alias("part"))
    # An explicit number of partitions, as adaptive execution would squeeze the days and all their copies into few tasks.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filled = (dense_panel(daily).join(parts, "sku_id")
              .select("day", "sku_id", "sold", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
              .repartition(tasks, "sku_id", "part"))
    copies = filled.join(entries, ["sku_id", "part"]).select("day", "sku_id", "c_sku", "c_price", F.explode_outer("sold").alias("sold"))
    return copies.select(
        "day", "sku_id",
        F.coalesce("sold.sku", "c_sku").alias("sku"),
        F.coalesce("sold.price", "c_price").alias("price"),
        F.coalesce("sold.qty", F.lit(0)).cast("long").alias("qty"),
    )


def price_fanout_check(lines: DataFrame) -> DataFrame:
    """Products carrying more than one (name, price) pair, with pair, name and price counts."""
    entries = sku_catalog(lines)
    counts = entries.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct("sku").alias("n_names"),
        F.count_distinct("price").alias("n_prices"),
    )
    return counts.where(F.col("n_pairs") > 1)


def sold_units(lines: DataFrame, status: DataFrame, sold_statuses: Sequence[int] = SOLD_STATUSES) -> DataFrame:
    """Units per (sku_id, day) counting each line once per sold-status row of its order.

    Status rows are reduced to one count per order before the join, so the join
    input is at most one row per order on that side.
    """
    sold_rows = (status.where(F.col("order_id").isNotNull() & F.col("status_id").isin(list(sold_statuses)))
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("n_sold")))
    matched = (lines.where(F.col("order_id").isNotNull() & F.col("timestamp").isNotNull()
                           & F.col("sku_id").isNotNull())
               .join(sold_rows, "order_id", "inner"))
    return (matched.groupBy("sku_id", F.to_date("timestamp").alias("day"))
            .agg(F.sum(F.col("qty") * F.col("n_sold")).alias("sold_qty")))


def sold_units_panel(lines: DataFrame, status: DataFrame,
                     sold_statuses: Sequence[int] = SOLD_STATUSES) -> DataFrame:
    """Status-filtered units per catalog entry on every observed order date.

    A product with k catalog entries has k rows per date, all with the same qty.
    ``day`` is ISO text, as the warehouse table publishes it.
    """
    calendar = observed_calendar(lines)
    lo, hi = span_bounds(calendar)
    by_day = Window.partitionBy("sku_id").orderBy("day")
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Catalog entries meet the product's days with sales; only then does each of these add the days up to the next one.
    sold = sold_units(lines, status, sold_statuses).repartition(tasks, "sku_id").select(
        "sku_id", F.col("day").alias("_sold_on"), "sold_qty",
        F.when(F.row_number().over(by_day) > 1, F.col("day")).alias("_from"), F.date_sub(F.lead("day").over(by_day), 1).alias("_to"))
    spans = sku_catalog(lines).repartition(tasks, "sku_id").join(sold, "sku_id", "left")
    # The observed calendar has at most one row per day of the history: safe to broadcast.
    panel = (spans.select("sku_id", "sku", "price", "_sold_on", "sold_qty", explode_days(F.coalesce("_from", lo), F.coalesce("_to", hi)))
             .join(F.broadcast(calendar), "day", "left_semi"))
    return panel.select(
        F.date_format("day", "yyyy-MM-dd").alias("day"), "sku_id", "sku", "price",
        F.coalesce(F.when(F.col("day") == F.col("_sold_on"), F.col("sold_qty")), F.lit(0)).cast("long").alias("qty"),
    )


def last_known_price(lines: DataFrame) -> DataFrame:
    """Per product, the price the gap-free panel carries on its last date.

    That is the earliest-line price of the product's latest day with a price; one
    aggregation over the lines, so a forecast run that builds only the last weeks
    of the panel still prices products that have not sold recently.
    """
    daily = daily_product_sales(lines).where(F.col("price").isNotNull())
    return daily.groupBy("sku_id").agg(F.max(F.struct("day", "price")).getField("price").alias("price"))


def panel_ending_on(lines: DataFrame, days: Sequence[date], window: int) -> DataFrame:
    """The panel rows that trailing windows of ``window`` days need on each of ``days``, whatever the lines' last date.

    ``since`` is the product's first order date: before it the product wasn't known.
    """
    dated = dated_lines(lines).where(F.col("day") <= max(days))
    lo, _ = span_bounds(dated.select("day"))
    start = F.greatest(lo, F.date_sub(F.lit(min(days)), window - 1))
    units = (dated.where(F.col("day") >= start).groupBy("sku_id", "day")
             .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty")))
    products = spread_products(dated.groupBy("sku_id").agg(F.min("day").alias("since")))
    grid = products.select("sku_id", "since", explode_days(start, F.lit(max(days))))
    return (grid.join(units, ["sku_id", "day"], "left")
            .withColumn("qty", F.coalesce(F.col("qty"), F.lit(0)).cast("long")))


def prices_on(lines: DataFrame, days: Sequence[date]) -> DataFrame:
    """The price that the gap-free panel carries for each product on each of ``days``; no row where none is known yet."""
    daily = daily_product_sales(lines).where(F.col("price").isNotNull())
    known = [F.max(F.when(F.col("day") <= day, F.struct("day", "price"))).getField("price") for day in days]
    priced = daily.groupBy("sku_id").agg(F.array(*[
        F.struct(F.lit(day).alias("day"), price.alias("price")) for day, price in zip(days, known)]).alias("known"))
    return priced.select("sku_id", F.inline("known")).where(F.col("price").isNotNull())
