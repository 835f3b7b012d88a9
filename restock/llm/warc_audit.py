"""Fixity audit of replicated WARC archives with hash trees.

Each record is hashed where it lies; only digests and lengths travel. An archive's records
are leaves in the order of their offsets. A tree node covers a range of offsets and hashes
the digests of what lies in it. Two replicas whose roots agree are equal; where they
differ, only the mismatching branches are followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from restock.session import cut_lineage

LEAF_BYTES = 1 << 18  # the offsets that a lowest node covers
FANOUT = 16


def response_record(record_id: Column, url: Column, body: Column) -> Column:
    """A WARC response record, header and body with its closing blank lines; nulls are written as empty."""
    text = F.coalesce(body, F.lit(""))
    header = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:"), record_id.cast("string"),
                      F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                      F.lit("\r\nContent-Length: "), F.octet_length(text).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(header, text, F.lit("\r\n\r\n"))


def record_digests(records: DataFrame) -> DataFrame:
    """``archive``, ``position``, ``offset``, ``length`` and ``digest`` of ``archive``, ``position``, ``record`` rows.

    Records follow each other without gaps in the order of ``position``. Rows whose archive
    or position is null belong to no archive and are left out; a null record has no bytes.
    Of records at the same position, the one with the smaller digest comes first.
    """
    record = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    hashed = (records.where("archive IS NOT NULL AND position IS NOT NULL")
              .select("archive", F.col("position").cast("long").alias("position"),
                      F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest")))
    before = Window.partitionBy("archive").orderBy("position", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def tree_levels(digests: DataFrame, levels: int) -> list[DataFrame]:
    """The tree's nodes (``archive``, ``node``, ``hash``) from the lowest level up; the last has one root per archive."""
    def hashed(rows: DataFrame, node: Column, order: str, value: Column) -> DataFrame:
        return (rows.groupBy("archive", node.alias("node"))
                .agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("at"), value.alias("value")))).alias("parts"))
                .select("archive", "node", F.sha2(F.array_join(F.transform(
                    "parts", lambda part: F.concat_ws(":", part["at"].cast("string"), part["value"])), "\n"), 256).alias("hash")))

    found = [hashed(digests, F.floor(F.col("offset") / LEAF_BYTES), "offset",
                    F.concat_ws(":", F.col("position").cast("string"), F.col("length").cast("string"), F.col("digest")))]
    for level in range(levels):
        found.append(hashed(found[-1], _parent(level, levels), "node", F.col("hash")))
    return found


def _parent(level: int, levels: int) -> Column:
    """The node above one of ``level``; all nodes below the top level share the root."""
    return F.lit(0).cast("long") if level == levels - 1 else F.floor(F.col("node") / FANOUT)


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """The nodes that only one side has, or whose hashes differ."""
    both = ours.select("archive", "node", F.col("hash").alias("ours")).join(
        theirs.select("archive", "node", F.col("hash").alias("theirs")), ["archive", "node"], "full")
    return both.where(~F.col("ours").eqNullSafe(F.col("theirs"))).select("archive", "node")


def audit(original: DataFrame, replica: DataFrame, levels: int = 3) -> DataFrame:
    """The records in which two replicas of the same archives differ.

    Both tables hold ``archive``, ``position`` and ``record``. Returns ``archive``,
    ``position``, ``offset`` and ``length`` (in the original, or in the replica where the
    original lacks the record) and ``damage``: ``altered``, ``missing`` or ``added``, as seen
    from the original. A record that only moved, since one before it changed its length,
    is intact. Repeated records at a position are compared as often as they are there.
    """
    left, right = (cut_lineage(record_digests(side)) for side in (original, replica))
    trees = list(zip(tree_levels(left, levels), tree_levels(right, levels)))
    suspects = _differing(*trees[-1])
    for level in range(levels - 1, -1, -1):
        above = suspects.withColumnRenamed("node", "above")
        suspects = _differing(*(side.withColumn("above", _parent(level, levels)).join(above, ["archive", "above"], "left_semi")
                                for side in trees[level]))
    turn = F.row_number().over(Window.partitionBy("archive", "position").orderBy("digest"))

    def within(side: DataFrame) -> DataFrame:
        return (side.withColumn("node", F.floor(F.col("offset") / LEAF_BYTES))
                .join(suspects, ["archive", "node"], "left_semi").withColumn("turn", turn)
                .select("archive", "position", "turn", F.struct("offset", "length", "digest").alias("found")))

    both = within(left).alias("l").join(within(right).alias("r"), ["archive", "position", "turn"], "full")
    ours, theirs = F.col("l.found"), F.col("r.found")
    damage = (F.when(theirs.isNull(), "missing").when(ours.isNull(), "added")
              .when(ours["digest"] != theirs["digest"], "altered"))
    place = F.coalesce(ours, theirs)
    return (both.select("archive", "position", place["offset"].alias("offset"), place["length"].alias("length"),
                        damage.alias("damage")).where("damage IS NOT NULL"))
