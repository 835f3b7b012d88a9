"""Vectors that take part in comparisons, and Arrow columns of them as NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector that isn't null or empty and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def is_comparable(vector: Column) -> Column:
    """True for a vector with a direction: finite and not all zero."""
    return F.coalesce(is_finite(vector) & F.exists(vector, lambda x: x != 0), F.lit(False))


def integer_steps(vector: Column, steps: int) -> Column:
    """Each component in whole steps of ``1 / steps``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def comparable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows with an id and a comparable vector."""
    return (embeddings.select("vec_id", "embedding")
            .where(F.col("vec_id").isNotNull() & is_comparable(F.col("embedding"))))


def matrix(column: pa.ChunkedArray | pa.Array, start: int = 0, end: int | None = None) -> np.ndarray:
    """Rows ``start`` to ``end`` of a list column, all equally long, as a matrix of doubles."""
    rows = column.slice(start, None if end is None else end - start)
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(rows), -1)
