"""Hard negatives for contrastive training, by a vertical scan of vectors in integer steps.

Vectors lie in shards, one column for each dimension. An anchor reads the columns in the order
of its own components, largest magnitude first. What the unread columns can still add to a
score lies between bounds that follow from each column's smallest and largest component. Rows
whose score can't reach what is looked for any more drop out, so that most columns are read for
few rows, and the scores of those that remain are exact.

Two scans answer an anchor: one for its positives, the best rows of its own label, and one for
the rows of other labels whose scores lie in a window below that of a positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from restock.llm.vectors import integer_steps, is_finite, matrix
from restock.session import cut_lineage, ship_package

SHARD_ROWS = (8_192, 131_072)
COLUMNS_AT_ONCE = 8


class Shard:
    """The rows of a shard by label, a column for each dimension; of rows that share an id the first counts."""

    def __init__(self, rows: pa.Table):
        _, firsts = np.unique(rows["vec_id"].to_numpy(), return_index=True)
        firsts = firsts[np.argsort(rows["label"].to_numpy()[firsts], kind="stable")]
        self.ids, self.labels = rows["vec_id"].to_numpy()[firsts], rows["label"].to_numpy()[firsts]
        self.columns = np.ascontiguousarray(matrix(rows["steps"])[firsts].T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: slice, wanted: np.ndarray,
             possible: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and exact scores of the ``wanted`` ones of ``rows`` that stay possible to the end.

        ``possible`` tells from the least and the most that each row can score whether it is still of use.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        reach = np.stack([anchor * self.low, anchor * self.high])[:, order]
        # What the columns from each place on can add, at least and at most.
        least, most = (np.append(np.cumsum(end[::-1])[::-1], 0) for end in (reach.min(axis=0), reach.max(axis=0)))
        columns, alive, scores = self.columns[:, rows], None, 0
        for start in range(0, len(order), COLUMNS_AT_ONCE):
            read, after = order[start:start + COLUMNS_AT_ONCE], min(start + COLUMNS_AT_ONCE, len(order))
            if alive is None:
                alive = np.flatnonzero(wanted)
                scores = (anchor[read] @ columns[read])[alive]
            else:
                scores = scores + anchor[read] @ columns[read[:, None], alive]
            useful = possible(scores + least[after], scores + most[after])
            if not useful.all():
                alive, scores = alive[useful], scores[useful]
        return alive + rows.start, scores

    def best_of_label(self, anchor: np.ndarray, anchor_id: int, label: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``count`` best rows of a label, but for the anchor itself."""
        rows = slice(*self.labels.searchsorted([label, label + 1]))

        def possible(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            return most >= _at_rank(least, count)

        found, scores = self.scan(anchor, rows, self.ids[rows] != anchor_id, possible)
        return _best(self.ids[found], scores, count)

    def best_in_windows(self, anchor: np.ndarray, label: int, windows: np.ndarray,
                        count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window of 100-fold scores, ids and scores of the ``count`` best rows of other labels in it."""

        def possible(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            useful = np.zeros(len(least), dtype=bool)
            for low, high in windows:
                within = (100 * least >= low) & (100 * most <= high)
                useful |= (100 * most >= low) & (100 * least <= high) & (most >= _at_rank(least[within], count))
            return useful

        found, scores = self.scan(anchor, slice(0, len(self.ids)), self.labels != label, possible)
        for low, high in windows:
            within = (100 * scores >= low) & (100 * scores <= high)
            yield _best(self.ids[found[within]], scores[within], count)


def _at_rank(scores: np.ndarray, count: int) -> float:
    """The score that ``count`` rows reach; no bound if there are fewer."""
    return np.partition(scores, -count)[-count] if len(scores) >= count else -np.inf


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]


def _scan_shards(rows: DataFrame, anchors: DataFrame, answer: Callable, schema: str) -> DataFrame:
    """``answer(shard, anchor)`` for every anchor at every shard with vectors of its length.

    A task holds one shard at a time. The anchors come after its rows and pass through, so
    memory doesn't depend on their number.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = rows.count()
    # One shard for each task, in so far as that leaves shards of a useful and bounded size.
    shards = -(-count // min(max(count // partitions, SHARD_ROWS[0]), SHARD_ROWS[1])) or 1
    length = F.size("steps").alias("length")
    own = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    stored = rows.select(length, own, F.lit(False).alias("asks"), "vec_id", "label", "steps",
                         F.lit(None).cast("array<struct<id: bigint, score: bigint>>").alias("positives"))
    asking = anchors.select(length, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                            F.lit(True).alias("asks"), "vec_id", "label", "steps", "positives")

    def scan(batches):
        waiting, place, shard = [], None, None
        for batch in batches:
            places = np.stack([batch[name].to_numpy(zero_copy_only=False) for name in ("length", "shard", "asks")])
            cuts = np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                part, before, place = batch.slice(start, end - start), place, tuple(places[:2, start])
                if place != before:
                    waiting, shard = [], None
                if not places[2, start]:
                    waiting.append(part)
                    continue
                if waiting:
                    waiting, shard = [], Shard(pa.Table.from_batches(waiting))
                if shard is not None:
                    yield from answer(shard, part)

    dealt = stored.union(asking).repartition(shards, "length", "shard")
    return dealt.sortWithinPartitions("length", "shard", "asks", "vec_id", "label", "steps").mapInArrow(scan, schema)


def _top(found: DataFrame, keys: list[str], other: str, score: str, count: int) -> DataFrame:
    """The best ``count`` rows for each of ``keys`` with their ``rank``, ties to the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), steps: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels in a window below the positive.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks the anchors.
    Components count in whole steps of ``1 / steps``; a score is the inner product with the
    anchor, exact below 2 to the 53rd. An anchor's positives are its best other rows of the same label.
    ``window`` gives the least and the greatest score of a negative in per cent of the positive's,
    so a positive with a negative score has none. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. Rows with a null id, label or vector, or with a null or non-finite
    component, take no part, and vectors of different lengths aren't compared. Of rows that share an
    id, the one with the smallest label and then vector counts.
    """
    ship_package(embeddings.sparkSession)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding"))
    rows = embeddings.where(usable).select("vec_id", F.col("label").cast("long").alias("label"),
                                           integer_steps(F.col("embedding"), steps).alias("steps"), is_anchor.alias("anchor"))
    anchors = (rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "steps")).alias("row"))
               .select("vec_id", "row.*"))
    low, high = window

    def find_positives(shard: Shard, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [shard.best_of_label(anchor, anchor_id, label, positives) for anchor, anchor_id, label in
                 zip(matrix(asked["steps"]), asked["vec_id"].to_numpy(), asked["label"].to_numpy())]
        yield _batch({"vec_id": np.repeat(asked["vec_id"].to_numpy(), [len(ids) for ids, _ in found]),
                      "id": np.concatenate([ids for ids, _ in found]), "score": np.concatenate([s for _, s in found])})

    def find_negatives(shard: Shard, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = []
        for anchor, anchor_id, label, wanted in zip(matrix(asked["steps"]), asked["vec_id"].to_pylist(),
                                                    asked["label"].to_numpy(), asked["positives"].to_pylist()):
            scores = np.array([positive["score"] for positive in wanted], dtype=float)
            in_windows = shard.best_in_windows(anchor, label, scores[:, None] * [low, high], negatives)
            for positive, (ids, reached) in zip(wanted, in_windows):
                same = np.tile([anchor_id, positive["id"], positive["score"]], (len(ids), 1))
                found.append(np.column_stack([same, ids, reached.astype(np.int64)]))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        yield _batch(dict(zip(names, np.concatenate(found).T)))

    nothing = F.lit(None).cast("array<struct<id: bigint, score: bigint>>")
    found = _scan_shards(rows, anchors.withColumn("positives", nothing), find_positives, "vec_id long, id long, score long")
    best = cut_lineage(_top(found, ["vec_id"], "id", "score", positives)
                       .groupBy("vec_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    found = _scan_shards(rows, anchors.join(best, "vec_id"), find_negatives,
                         "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (_top(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values.astype(np.int64)) for name, values in columns.items()})
