"""Compressed vectors: each is cut into parts, and each part becomes its nearest codebook entry.

Parts lie on a grid of whole numbers. The grid is divided into boxes, and for each box in
which a part falls the entries are sorted out once: one whose least distance to the box is
greater than another's greatest distance is nowhere in it the nearest. The rest are remembered
for the box, and only they are compared exactly with each part in it.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.vectors import integer_steps, is_finite, matrix
from restock.session import cut_lineage, ship_package

BOX_STEPS = 16
ROWS_AT_ONCE = 4096


@dataclass
class Codebooks:
    """Entries by part, entry and position within the part."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


class BoxedSearch:
    """The nearest entry of one codebook, with the entries that matter remembered for each box met."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.known: dict[bytes, np.ndarray] = {}

    def candidates(self, boxes: np.ndarray) -> list[np.ndarray]:
        """For each box, the entries that may be the nearest somewhere in it, by index."""
        keys = [box.tobytes() for box in boxes]
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            low = boxes[new][:, None] * BOX_STEPS
            below, above = low - self.entries, self.entries - (low + BOX_STEPS - 1)
            least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
            most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
            for i, useful in zip(new, least <= most.min(axis=1, keepdims=True)):
                self.known[keys[i]] = np.flatnonzero(useful)
        return [self.known[key] for key in keys]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each part's nearest entry, ties to the lower one, and the squared distance."""
        boxes, box_of = np.unique(parts // BOX_STEPS, axis=0, return_inverse=True)
        listed = self.candidates(boxes)
        counts = np.array([len(entries) for entries in listed])
        # The candidates of each part, one part after the other.
        own = counts[box_of.ravel()]
        ends = np.cumsum(own)
        part = np.repeat(np.arange(len(parts)), own)
        place = np.arange(ends[-1]) - np.repeat(ends - own, own)
        entry = np.concatenate(listed)[np.repeat((np.cumsum(counts) - counts)[box_of.ravel()], own) + place]
        away = ((parts[part] - self.entries[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(away, ends - own)
        # Candidates are listed by index, so the first at the least distance has the lowest.
        hits = np.flatnonzero(away == least[part])
        _, first = np.unique(part[hits], return_index=True)
        return entry[hits[first]], least


def _searches(codebooks: Codebooks) -> list[BoxedSearch]:
    return [BoxedSearch(entries) for entries in codebooks.entries]


def _assigned(vectors: pa.Array, searches: list[BoxedSearch]):
    """Blocks of vectors cut into parts, with the code and squared distance of each part."""
    for start in range(0, len(vectors), ROWS_AT_ONCE):
        points = matrix(vectors, start, min(start + ROWS_AT_ONCE, len(vectors))).astype(np.int64)
        parts = points.reshape(len(points), len(searches), -1)
        found = [search.nearest(parts[:, i]) for i, search in enumerate(searches)]
        yield parts, np.stack([code for code, _ in found], axis=1), np.stack([away for _, away in found], axis=1)


def _moved(rows: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    parts, size, width = codebooks.entries.shape

    def add_up(batches):
        searches, total = _searches(codebooks), np.zeros((parts, size, width + 1), dtype=np.int64)
        for batch in batches:
            for cut, codes, _ in _assigned(batch["steps"], searches):
                counted = np.append(cut, np.ones_like(cut[:, :, :1]), axis=2)
                np.add.at(total, (np.arange(parts), codes), counted)
        part, entry = np.nonzero(total[:, :, -1])
        sums = total[part, entry]
        yield pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
                                          "sums": pa.array(list(sums), pa.list_(pa.int64()))})

    added = (rows.select("steps").mapInArrow(add_up, "part int, entry int, sums array<long>").groupBy("part", "entry")
             .agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums")))
    entries = codebooks.entries.copy()
    for part, entry, sums in added.collect():  # one row for each codebook entry at most
        entries[part, entry] = np.array(sums[:-1]) // sums[-1]
    return Codebooks(entries)


def fit_codebooks(rows: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks of ``vec_id`` and ``steps``: the vectors with the smallest ids, moved to the middle of their parts ``rounds`` times.

    Every round reads all rows. None if there are no rows.
    """
    first = [steps for _, steps in rows.select("vec_id", "steps").orderBy("vec_id", "steps").limit(size).collect()]
    if not first:
        return None
    codebooks = Codebooks(np.array(first, dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        codebooks = _moved(rows, codebooks)
    return codebooks


def coded(rows: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``codes`` (array<int>, an entry for each part) and ``error``, the squared distance over all parts."""
    ship_package(rows.sparkSession)

    def encode(batches):
        searches = _searches(codebooks)
        for batch in batches:
            done = [(codes, away.sum(axis=1)) for _, codes, away in _assigned(batch["steps"], searches)]
            if done:
                codes = np.concatenate([codes for codes, _ in done]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "label": batch["label"],
                                                  "codes": pa.array(list(codes), pa.list_(pa.int32())),
                                                  "error": pa.array(np.concatenate([away for _, away in done]))})

    schema = f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, codes array<int>, error long"
    return rows.select("vec_id", "label", "steps").mapInArrow(encode, schema)


def decoded(codes: list[int], codebooks: Codebooks) -> np.ndarray:
    """The vector in whole steps that a code stands for."""
    return np.concatenate([entries[code] for code, entries in zip(codes, codebooks.entries)])


def compressed(embeddings: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2, steps: int = 256) -> DataFrame:
    """Codes of all vectors, with how far each and each label's vectors together lie from what the codes stand for.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``. Components count in whole steps of
    ``1 / steps``, rounded down. Returns ``vec_id``, ``codes``, ``error`` (squared distance in steps),
    ``label_error`` (its sum over the rows of the same label; rows without one belong together) and
    ``codebooks_sha256``.

    Null and empty vectors and those with null or non-finite components are left out. Repeated rows
    and ids count as often as they are there. All vectors must have the same length, a multiple of
    ``parts``; otherwise the job fails.
    """
    ship_package(embeddings.sparkSession)
    rows = (embeddings.where(is_finite(F.col("embedding")))
            .select("vec_id", "label", integer_steps(F.col("embedding"), steps).alias("steps")))
    codebooks = fit_codebooks(rows, parts, size, rounds)
    if codebooks is None:
        return _nothing_coded(embeddings.sparkSession)
    codes = cut_lineage(coded(rows, codebooks))
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(errors, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "codes", "error", "label_error", F.lit(codebooks.digest()).alias("codebooks_sha256")))


def _nothing_coded(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "vec_id long, codes array<int>, error long, label_error long, codebooks_sha256 string")
