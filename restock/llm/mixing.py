"""Mixing sources to target weights by Pfair scheduling.

Each source's rows form blocks of equal size, and every slot of the mix takes one block. A source
of weight w (all weights adding up to 1) has a release time and a deadline for each of its blocks:
block k, from 0, may not come before slot k / w and has to be in by (k + 1) / w. Of the blocks
released, the one with the earliest deadline takes the slot. All deadlines can be kept, so at any
slot a source is less than one block ahead of its share or behind it, for good and by the exact weights.

Slots are dealt in stretches that don't wait for each other. How many blocks are waiting at a slot
follows from the weights; only which ones depends on the past. Every block waiting there is due
within one interval of the rarest source. So a stretch starts that much earlier, with as many
unnamed blocks waiting: once the interval is over, the same blocks wait as in the schedule from slot 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

STRETCH_BLOCKS = 1000
BUCKET_ROWS = 20_000
SHARE_BITS = 49
DEALT_SLOTS = 5000
STEP_SLOTS = 100


def tempered_weights(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """``source`` and ``weight``: each source's row count to a power below one, which lifts small sources."""
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def source_shares(weights: DataFrame) -> DataFrame:
    """``source``, its number ``id``, its ``share`` as a whole number, and ``whole``, the sum of all shares.

    Weights are scaled by a power of two, so those that are whole numbers keep their exact proportions.
    Sources whose weight is null, NaN, infinite or not positive are left out; repeated sources add up.
    """
    usable = (weights.where("weight > 0 AND weight < double('infinity')")
              .groupBy("source").agg(F.sum("weight").alias("weight")))
    listed = usable.agg(F.sort_array(F.collect_list(F.struct("weight", "source"))).alias("listed"), F.sum("weight").alias("total"))
    shares = listed.selectExpr("listed", f"""transform(listed, x ->
        greatest(1L, bigint(round(x.weight * pow(2, floor({SHARE_BITS} - log2(total))))))) AS shares""")
    return (shares.selectExpr("*", "aggregate(shares, 0L, (sum, share) -> sum + share) AS whole")
            .selectExpr("inline(transform(shares, (share, i) -> struct(listed[i].source AS source, i AS id, share, whole)))"))


def _start(block: str, of: str, up: bool = False) -> str:
    """``block`` divided by the source's part of the whole: the slot at which the block is due to start, rounded down or up."""
    more = f" + {of}.share - 1" if up else ""
    return f"(cast({block} AS decimal(19, 0)) * {of}.whole{more}) div {of}.share"


def _job(block: str, of: str) -> str:
    """A block with its deadline first, so that the smallest of these is the most urgent."""
    return (f"struct({_start(f'{block} + 1', of, up=True)} AS deadline, {of}.id AS id, {_start(block, of)} AS release, "
            f"{block} AS block, {of}.share AS share, {of}.whole AS whole)")


def block_slots(shares: DataFrame, blocks: DataFrame) -> DataFrame:
    """``id``, ``block`` and ``slot``: the schedule up to the slot by which every source has dealt its ``blocks``.

    ``blocks`` has ``id`` and ``n_blocks``. A source goes on taking its slots after its last block.
    """
    plan = (shares.select("id", F.struct("id", "share", "whole").alias("x")).join(blocks, "id", "left")
            .agg(F.sort_array(F.collect_list("x")).alias("sources"), F.expr(f"max({_start('n_blocks', 'x', up=True)})").alias("n_slots"),
                 F.expr("max(x.whole div x.share) + 3").alias("interval")))
    stretches = (plan.where("n_slots > 0").withColumn("dealt", F.greatest("interval", F.lit(DEALT_SLOTS)))
                 .select("*", F.explode(F.expr("sequence(0L, n_slots - 1, dealt)")).alias("first"))
                 .withColumn("since", F.expr("greatest(first - interval, 0L)")))
    tasks = int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    released = "(cast(since AS decimal(19, 0)) * x.share + x.whole - 1) div x.whole"
    waiting = stretches.repartition(tasks, "first").selectExpr(
        "first", "since", "least(first + dealt, n_slots) - 1 AS last", f"transform(sources, x -> {_job(released, 'x')}) AS jobs")
    # The unnamed blocks take the first slots.
    begin = "aggregate(jobs, 0L, (sum, job) -> sum + job.block)"
    none = "cast(array() AS array<struct<id: int, block: bigint, slot: bigint>>)"
    deal = f"""(s, slot) -> transform(array(array_min(filter(s.jobs, job -> job.release <= slot))), next -> struct(
        transform(s.jobs, job -> if(job.id = next.id, {_job("job.block + 1", "job")}, job)) AS jobs,
        array_append(s.dealt, struct(next.id AS id, next.block AS block, slot AS slot)) AS dealt))[0]"""
    # Slots are collected in short steps, as a growing array is copied each time.
    return waiting.withColumn("begin", F.expr(begin)).selectExpr("first", f"""inline(flatten(
        aggregate(sequence(begin, last, {STEP_SLOTS}L), struct(jobs, cast(array() AS array<array<struct<id: int, block: bigint, slot: bigint>>>) AS dealt),
            (all, step) -> transform(array(
                aggregate(sequence(step, least(step + {STEP_SLOTS - 1}, last)), struct(all.jobs AS jobs, {none} AS dealt), {deal})),
                done -> struct(done.jobs AS jobs, array_append(all.dealt, done.dealt) AS dealt))[0]).dealt))""").where(
        "slot >= first").select("id", "block", "slot")


def mix_positions(docs: DataFrame, weights: DataFrame, block_rows: int = 8) -> DataFrame:
    """Adds ``mix_block`` and ``mix_position`` to the rows of ``docs``: their place in the mix.

    Sorting by ``mix_position`` gives the mix; positions are unique and have gaps where a
    block isn't full. Within a source, rows go by a hash of ``doc_id``. Every row has a
    place: once a source is used up, the others go on in their proportions. A null source is
    a source of its own. Rows whose source has no weight are left out, as the mix gives them
    no share. Repeated rows and null ids take places of their own. Columns of ``docs`` that
    carry these two names are replaced.

    A source's rows are numbered in buckets of bounded size, so one that holds most rows is
    spread over many tasks.
    """
    docs = docs.drop("mix_block", "mix_position")
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    shares = source_shares(weights)
    sources = (shares.alias("p").join(counts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")))
               .select("p.source", "id", "n", F.ceil(F.col("n") / BUCKET_ROWS).alias("buckets")))
    slots = block_slots(shares, sources.select("id", F.ceil(F.col("n") / block_rows).alias("n_blocks")))
    order = F.xxhash64("doc_id")
    dealt = (docs.alias("d").join(F.broadcast(sources.alias("s")), F.col("d.source").eqNullSafe(F.col("s.source")))  # a row for each source
             .select(F.struct("d.*").alias("row"), F.col("s.id").alias("id"),
                     order.alias("order"), F.pmod(F.shiftrightunsigned(order, 8), F.col("s.buckets")).alias("bucket")))
    earlier = Window.partitionBy("id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("id", "bucket").agg(F.count("*").alias("n"))
              .select("id", "bucket", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")))
    # A bucket's blocks are few enough for one array of their slots.
    blocks = starts.select("id", "bucket", "start", F.explode(F.expr(
        f"sequence(start div {block_rows}, (start + n - 1) div {block_rows})")).alias("block"))
    placed = (blocks.join(slots, ["id", "block"]).groupBy("id", "bucket", "start")
              .agg(F.sort_array(F.collect_list(F.struct("block", "slot")))["slot"].alias("slots")))
    within = F.row_number().over(Window.partitionBy("id", "bucket").orderBy("order")) - 1
    numbered = (dealt.withColumn("within", within).join(placed, ["id", "bucket"])
                .withColumn("number", F.col("start") + F.col("within")))
    block = F.expr(f"number div {block_rows}")
    slot = F.get("slots", (block - F.expr(f"start div {block_rows}")).cast("int"))
    return numbered.select("row.*", block.alias("mix_block"), (slot * block_rows + F.col("number") % block_rows).alias("mix_position"))


def mixed(docs: DataFrame, weights: DataFrame, block_rows: int = 8, stretch_blocks: int = STRETCH_BLOCKS) -> DataFrame:
    """The rows of ``docs`` in mix order, with the same columns.

    Each partition holds whole stretches of ``stretch_blocks`` slots in order, so every file
    written from it carries the sources at their target weights.
    """
    placed = mix_positions(docs, weights, block_rows)
    stretch = F.floor(F.col("mix_position") / (stretch_blocks * block_rows))
    return placed.repartition(stretch).sortWithinPartitions("mix_position").select(docs.columns)
