"""Approximate nearest neighbours with a vantage-point tree for each shard of the vectors.

A node of the tree picks one of its vectors, the vantage point, and splits the others by
their distance to it at the median. By the triangle inequality a search may skip the
side that lies further off than the nearest found so far. Multiplying that distance by a
factor above one skips more, at some loss; a factor of one gives exact results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from restock.llm.vectors import comparable_vectors, matrix
from restock.session import ship_package

SHARD_ROWS = 8192
QUERY_ROWS = 2048
LEAF_ROWS = 256


@dataclass
class Node:
    """A leaf holds rows; any other node splits the rows within ``radius`` of its vantage point from the rest."""

    rows: np.ndarray
    vantage: np.ndarray | None = None
    radius: float = 0.0
    inside: Node | None = None
    outside: Node | None = None


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of every query to every point, from the differences of their components."""
    out = np.empty((len(queries), len(points)))
    for i, query in enumerate(queries):
        gap = points - query
        out[i] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
    return out


def build_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """A vantage-point tree of the given rows; rows that are all equally far from the vantage point stay in one leaf."""
    if len(rows) <= LEAF_ROWS:
        return Node(rows)
    vantage = points[rows[0]]
    away = distances(vantage[None], points[rows])[0]
    radius = float(np.median(away))
    near = away <= radius
    if near.all():
        near = away < radius
        radius = float(away[near].max()) if near.any() else radius
    if not near.any():
        return Node(rows)
    return Node(rows, vantage, radius, build_tree(points, rows[near]), build_tree(points, rows[~near]))


class Search:
    """The nearest rows found so far for a block of queries, nearest first, ties to the smaller id."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 neighbours: int, factor: float):
        self.points, self.ids, self.queries, self.query_ids, self.factor = points, ids, queries, query_ids, factor
        self.best = np.full((len(queries), neighbours), np.inf)
        self.best_ids = np.full((len(queries), neighbours), np.iinfo(np.int64).max)

    def visit(self, node: Node, asked: np.ndarray) -> None:
        """Search a node for the queries ``asked``, each on its own side of the vantage point first."""
        if not len(asked):
            return
        if node.vantage is None:
            self.compare(node.rows, asked)
            return
        gap = distances(node.vantage[None], self.queries[asked])[0] - node.radius
        within = gap <= 0
        self.visit(node.inside, asked[within])
        self.visit(node.outside, asked[~within])
        # Rounding must not hide a tie, so the bound gives way by a little.
        reachable = np.abs(gap) * self.factor <= self.best[asked, -1] + 1e-9 * (1 + node.radius)
        self.visit(node.outside, asked[within & reachable])
        self.visit(node.inside, asked[~within & reachable])

    def compare(self, rows: np.ndarray, asked: np.ndarray) -> None:
        away = distances(self.queries[asked], self.points[rows])
        ids = np.broadcast_to(self.ids[rows], away.shape)
        away[ids == self.query_ids[asked, None]] = np.inf
        away, ids = np.hstack([self.best[asked], away]), np.hstack([self.best_ids[asked], ids])
        order = np.lexsort((ids, away), axis=-1)[:, :self.best.shape[1]]
        self.best[asked] = np.take_along_axis(away, order, axis=1)
        self.best_ids[asked] = np.take_along_axis(ids, order, axis=1)


def nearest(embeddings: DataFrame, queries: DataFrame, neighbours: int = 10, factor: float = 1.0) -> DataFrame:
    """The ``neighbours`` nearest vectors of each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; ``score`` is the Euclidean distance in
    doubles, ties go to the smaller id, and rows with the query's own id are passed over.
    Null, empty and zero vectors and those with null or non-finite components take no
    part, nor do null ids; vectors of different lengths aren't compared. A repeated query
    is answered once; repeated vectors count as often as they are there.

    Vectors are dealt to shards and queries to blocks, both of bounded size; each shard
    meets each block in a task of its own.
    """
    ship_package(embeddings.sparkSession)
    points = comparable_vectors(embeddings)
    asked = comparable_vectors(queries).dropDuplicates(["vec_id"])
    shards = -(-points.count() // SHARD_ROWS) or 1
    blocks = -(-asked.count() // QUERY_ROWS) or 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
                .withColumn("length", F.size("embedding")))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(shard) and len(block):
            vectors = matrix(shard["embedding"])
            state = Search(vectors, shard["vec_id"].to_numpy(), matrix(block["embedding"]), block["vec_id"].to_numpy(),
                           neighbours, factor)
            state.visit(build_tree(vectors, np.arange(len(vectors))), np.arange(len(block)))
            row, column = np.nonzero(np.isfinite(state.best))
            found = {"query_id": state.query_ids[row], "vec_id": state.best_ids[row, column],
                     "score": state.best[row, column]}
        return pa.table(found, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    keys = ["length", "shard", "block"]
    found = (dealt(points, "shard", shards, "block", blocks).groupBy(keys)
             .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy(keys))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
