"""Comparing the rows of a group with each other, whatever the group's size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_cells(rows: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Deal the rows of each group into cells of bounded size in which every pair of rows meets.

    A group of up to ``block_rows`` rows is one cell. A larger one is cut into
    blocks by a hash of ``member``, and each pair of blocks gets a cell of its own.
    Adds ``block`` (the row's block in its group) and ``cell``; the result is
    partitioned by group and cell and sorted by them within each partition.
    """
    large = (rows.groupBy(group).count().where(F.col("count") > block_rows)
             .select(group, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    cells = F.transform(F.sequence(F.lit(0), blocks - 1),
                        lambda other: F.least("block", other) * blocks + F.greatest("block", other))
    return (rows.join(large, group, "left")
            .withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
            .withColumn("cell", F.explode(cells)).drop("blocks")
            .repartition(group, "cell").sortWithinPartitions(group, "cell"))


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 100_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join sorted Arrow batches into tables that hold whole groups, with the groups' boundaries."""
    waiting: list[pa.RecordBatch] = []
    size = 0

    def cut(last: bool):
        table = pa.Table.from_batches(waiting).combine_chunks()
        changed = np.zeros(len(table), dtype=bool)
        for key in keys:
            values = table[key].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(changed)
        end = len(table) if last else (starts[-1] if len(starts) else 0)
        return table, np.concatenate([[0], starts[starts < end], [end]]), end

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            size += batch.num_rows
        if size >= rows:
            table, bounds, end = cut(last=False)
            if end:
                yield table.slice(0, end), bounds
            waiting = table.slice(end).to_batches()
            size = rows // 2 if not end else len(table) - end
    if waiting:
        table, bounds, _ = cut(last=True)
        yield table, bounds


def roots(parent: np.ndarray, members: np.ndarray) -> np.ndarray:
    """The root of each member's tree; shortens the paths it walks."""
    found = parent[members]
    while not np.array_equal(above := parent[found], found):
        found = above
    parent[members] = found
    return found


def unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of ``left[k]`` and ``right[k]`` for every k; a set's root is its smallest index."""
    while len(left):
        left, right = roots(parent, left), roots(parent, right)
        apart = left != right
        left, right = left[apart], right[apart]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
