"""Near-duplicate documents by 64-bit SimHash fingerprints, compared at anchor points.

A covering code is a set of anchors such that every bit pattern lies within a small
radius of one. Two fingerprints that differ in few bits therefore meet at an anchor
if each is copied to every anchor within that radius plus the allowed difference.
The fingerprint is cut into three parts of 21, 21 and 22 bits: of two fingerprints
that differ in at most five bits, one part differs in at most one. The anchors of a
part are the words of the (15, 11) Hamming code, of radius one, on its low 15 bits,
with any values in the bits above. No link is missed, and nothing is sampled.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from restock.llm.components import connected_components
from restock.llm.groups import comparison_cells, unite, whole_groups
from restock.session import cut_lineage, ship_package

HASH_SEED = 42
PARTS = ((0, 21), (21, 21), (42, 22))  # first bit and length
CODE_BITS = 15
MAX_BITS = 5
BLOCK_ROWS = 8192


def text_fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; zero without words.

    A-Z are lower-cased and words end at ASCII white space. A shorter text is one shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    length = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - length + 1].tolist(), ends[length - 1:].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row's whole ``text``."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64())

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def _anchors(fingerprint: Column) -> Column:
    """The anchors of each part that lie within the code's radius plus one bit.

    The syndrome is the position of the bit to flip to reach the nearest code word
    (0: none). The words at distance two flip a pair of positions whose XOR is the syndrome.
    """
    def bit(position):
        return F.shiftright(F.call_function("shiftleft", F.lit(1).cast("long"), position), 1)

    found = []
    for number, (first, length) in enumerate(PARTS):
        part = F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << length) - 1).cast("long"))
        syndrome = reduce(Column.bitwiseXOR, [
            F.shiftright(part, i).bitwiseAND(F.lit(1).cast("long")) * (i + 1) for i in range(CODE_BITS)]).cast("int")
        near = F.transform(F.sequence(F.lit(0), F.lit(CODE_BITS)),
                           lambda i: part.bitwiseXOR(bit(i)).bitwiseXOR(bit(i.bitwiseXOR(syndrome))))
        home = part.bitwiseXOR(bit(syndrome))
        beside = F.array(*[home.bitwiseXOR(F.lit(1 << i).cast("long")) for i in range(CODE_BITS, length)])
        found.append(F.transform(F.array_union(near, beside), lambda anchor: anchor + F.lit(number << 22).cast("long")))
    return F.concat(*found)


def _links_at_anchors(max_bits: int):
    """For each anchor, ties every fingerprint to the smallest node it is connected with there."""

    def compare(batches):
        for table, bounds in whole_groups(batches, ["anchor", "cell"]):
            prints = table["fingerprint"].to_numpy().view(np.uint64)
            nodes = table["node"].to_numpy()
            parent = np.arange(len(nodes))
            # Row i meets row i + shift while both stand at the same anchor.
            ends = np.repeat(bounds[1:], np.diff(bounds))
            rows, shift = np.arange(len(nodes)), 1
            while len(rows := rows[rows + shift < ends[rows]]):
                close = rows[np.bitwise_count(prints[rows] ^ prints[rows + shift]) <= max_bits]
                unite(parent, close, close + shift)
                shift += 1
            linked = np.flatnonzero(parent != np.arange(len(nodes)))
            if len(linked):
                top = parent[linked]
                while not np.array_equal(above := parent[top], top):
                    top = above
                yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[top])], names=["a", "b"])

    return compare


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable by links. Equal fingerprints are
    compared as one. Texts without words (null, empty, white space) have fingerprint
    zero and are linked like any others. Rows that share an id are one document. A row
    with a null id keeps its fingerprint, links with nothing and has a null component.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    prints = cut_lineage(fingerprints(docs, shingle_words))
    known = prints.where("doc_id IS NOT NULL")
    distinct = cut_lineage(known.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    at_anchors = distinct.withColumn("anchor", F.explode(_anchors(F.col("fingerprint"))))
    links = (comparison_cells(at_anchors, "anchor", "fingerprint", BLOCK_ROWS)
             .select("anchor", "cell", "fingerprint", "node")
             .mapInArrow(_links_at_anchors(max_bits), "a long, b long"))
    repeated = (known.groupBy("doc_id").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
                .where("low != high").select("doc_id"))
    shared = (known.join(repeated, "doc_id").join(distinct, "fingerprint")
              .select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    component = connected_components(links.union(shared))
    groups = (distinct.join(component, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(groups, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` that are first in their group of near-duplicates, with the same columns.

    Of rows that repeat an id one stays; rows with a null id all stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").select(docs.columns)
    return kept.dropDuplicates(["doc_id"]).union(docs.where("doc_id IS NULL"))
