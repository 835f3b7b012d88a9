"""Near-duplicate embeddings by random-hyperplane signatures in several hash tables.

Each table gives a vector one sign bit per hyperplane; vectors that agree on all bits of
a table share a bucket and are compared exactly. The number of bits grows with the
number of vectors, so that buckets stay small, and the number of tables follows from it:
a pair right at the similarity limit is missed by every table with a chance of at most
``miss``, more similar pairs with far less.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.components import connected_components
from restock.llm.groups import comparison_cells, unite, whole_groups
from restock.llm.vectors import comparable_vectors, is_comparable, matrix
from restock.session import cut_lineage, ship_package

BUCKET_ROWS = 64
BLOCK_ROWS = 4096


def table_plan(vectors: int, similarity: float, miss: float) -> tuple[int, int]:
    """Bits of a table's signature and the number of tables for so many vectors."""
    bits = min(30, max(6, math.ceil(math.log2(max(vectors, 1) / BUCKET_ROWS + 1))))
    agree = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log1p(-agree)) if agree < 1 else 1


def _signatures(bits: int, tables: int, seed: int):
    @F.arrow_udf("array<int>")
    def signatures(vectors: pa.Array) -> pa.Array:
        values, lengths = vectors.flatten(), vectors.value_lengths().to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths)])
        numbers, out = values.to_numpy(zero_copy_only=False), np.empty((len(vectors), tables), dtype=np.int32)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            planes = np.random.default_rng([seed, length]).standard_normal((length, tables * bits))
            points = numbers[ends[rows][:, None] + np.arange(length)].astype(np.float64)
            signs = (points @ planes > 0).reshape(len(rows), tables, bits)
            out[rows] = signs @ (1 << np.arange(bits))
        return pa.ListArray.from_arrays(np.arange(0, out.size + 1, tables, dtype=np.int32), out.ravel())

    return signatures


def _links_in_buckets(similarity: float):
    """For each bucket: how many vectors each one links with for the first time, and one tie to its group there."""

    def compare(batches):
        for table, bounds in whole_groups(batches, ["bucket", "cell"]):
            node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
            block, number = table["block"].to_numpy(), table["number"].to_numpy()
            links, parent = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start < 2:
                    continue
                points = matrix(table["embedding"], start, end)
                points /= np.linalg.norm(points, axis=1, keepdims=True)
                codes = matrix(table["signatures"], start, end)[:, :number[start]]
                blocks = block[start:end]
                crossing = blocks.min() != blocks.max()
                for first in range(0, end - start, 512):
                    near = points[first:first + 512] @ points.T >= similarity
                    a, b = np.nonzero(near)
                    a += first
                    new = a < b
                    if crossing:  # pairs within a block are compared in the block's own cell
                        new &= blocks[a] != blocks[b]
                    a, b = a[new], b[new]
                    # Pairs that shared a bucket of an earlier table are counted there.
                    seen = np.zeros(len(a), dtype=bool)
                    for code in codes.T:
                        seen |= code[a] == code[b]
                    a, b = a[~seen] + start, b[~seen] + start
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    unite(parent, a, b)
            found = np.flatnonzero(links)
            top = parent[found]
            while not np.array_equal(above := parent[top], top):
                top = above
            yield pa.RecordBatch.from_arrays([pa.array(node[found]), pa.array(node[top]), pa.array(links[found])],
                                             names=["a", "b", "links"])

    return compare


def similar_vectors(embeddings: DataFrame, similarity: float = 0.95, miss: float = 1e-4, seed: int = 7) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings``.

    Two vectors are linked when their cosine, in doubles, is at least ``similarity``.
    ``n_links`` counts the other rows that a row is linked with directly, ``component_id``
    is the smallest id reachable by links, and ``kept`` marks the rows that have it.
    Equal vectors are compared as one. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do vectors of different lengths with
    each other. Rows with a null id link with nothing and aren't kept; other rows that
    repeat an id count as rows of their own.
    """
    ship_package(embeddings.sparkSession)
    usable = comparable_vectors(embeddings)
    distinct = cut_lineage(usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    bits, tables = table_plan(distinct.count(), similarity, miss)
    signed = distinct.withColumn("signatures", _signatures(bits, tables, seed)("embedding"))
    buckets = (signed.select("*", F.posexplode("signatures").alias("number", "signature"))
               .withColumn("bucket", F.xxhash64("number", "signature", F.size("embedding"))))
    cells = comparison_cells(buckets.drop("signature"), "bucket", "node", BLOCK_ROWS)
    found = cut_lineage(cells.mapInArrow(_links_in_buckets(similarity), "a long, b long, links long"))
    component = connected_components(found)
    counted = found.groupBy("a").agg(F.sum("links").alias("links"))
    classes = (distinct.join(component, "node", "left").join(counted, F.col("node") == F.col("a"), "left")
               .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    members = usable.join(classes, "embedding").select("vec_id", "n_links", "component_id")
    alone = embeddings.where(F.col("vec_id").isNull() | ~is_comparable(F.col("embedding"))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))

