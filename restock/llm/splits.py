"""A fixed split of documents into rows to learn from and rows held out for tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """True for the quarter of the documents whose id, as text, has a CRC-32 that leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
