"""Which forecast should stock follow? Weekly purchases replayed over the whole history at each forecast quantile."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions.expressions import week_end

SEEN_WEEKS = 11
PLACES = {0.1: 2, 0.5: 6, 0.9: 10}  # which of the demands seen, in ascending order, stands for a quantile


def weekly_demand(lines: DataFrame) -> DataFrame:
    """``sku_id`` and ``demand``: units of every Monday-to-Sunday week of the history, at least 0, as one array.

    The array has one entry for each week, however many lines a product has.
    """
    dated = lines.where("sku_id IS NOT NULL AND timestamp IS NOT NULL").withColumn("week", week_end(F.to_date("timestamp")))
    span = dated.agg(F.struct(F.min("week").alias("first"), F.max("week").alias("last"))).scalar()
    sums = dated.groupBy("sku_id", "week").agg(F.greatest(F.coalesce(F.sum("qty"), F.lit(0)), F.lit(0)).alias("units"))
    number = (F.datediff("week", span["first"]) / 7).cast("int")
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a given number isn't merged for small input
    listed = (sums.repartition(tasks, "sku_id").groupBy("sku_id").agg(F.sort_array(F.collect_list(F.struct(number.alias("week"), "units"))).alias("w"))
              .withColumn("n", (F.datediff(span["last"], span["first"]) / 7).cast("int") + 1))
    return listed.selectExpr("sku_id", """
        concat(array_repeat(0L, w[0].week), flatten(transform(w, (x, i) ->
            concat(array(x.units), array_repeat(0L, coalesce(get(w, i + 1).week, n) - x.week - 1))))) AS demand""")


def replay_stocking(lines: DataFrame, places: Mapping[float, int] = PLACES, seen_weeks: int = SEEN_WEEKS) -> DataFrame:
    """Units bought, lost to shortage and left lying per product, had stock followed each forecast quantile.

    Each Monday stock is raised to the forecast, a fixed place among the demands of the ``seen_weeks`` before.
    What demand exceeds stock is lost, what is left is kept. A history of ``seen_weeks`` or less gives no rows.
    """
    weeks = weekly_demand(lines).where(F.size("demand") > seen_weeks).selectExpr("sku_id", f"""
        transform(slice(demand, {seen_weeks + 1}, size(demand)), (units, i) ->
            struct(units, array_sort(slice(demand, i + 1, {seen_weeks})) AS seen)) AS weeks""")
    quantiles = F.inline(F.array(*[F.struct(F.lit(q).alias("quantile"), F.lit(place - 1).alias("place")) for q, place in places.items()]))
    replayed = weeks.select("sku_id", "weeks", quantiles).selectExpr("sku_id", "quantile", "weeks", """
        aggregate(weeks, struct(0L AS stock, 0L AS bought, 0L AS lost, 0L AS short, 0L AS held), (s, week) -> struct(
            greatest(s.stock, week.seen[place]) - least(week.units, greatest(s.stock, week.seen[place])) AS stock,
            s.bought + greatest(week.seen[place] - s.stock, 0L) AS bought,
            s.lost + greatest(week.units - greatest(s.stock, week.seen[place]), 0L) AS lost,
            s.short + if(week.units > greatest(s.stock, week.seen[place]), 1L, 0L) AS short,
            s.held + greatest(greatest(s.stock, week.seen[place]) - week.units, 0L) AS held)) AS end""")
    return replayed.selectExpr("sku_id", "quantile", "aggregate(weeks, 0L, (sum, week) -> sum + week.units) AS demand",
                               "end.bought AS bought", "end.lost AS lost", "end.short AS weeks_short", "end.held / size(weeks) AS avg_left")
