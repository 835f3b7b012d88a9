"""Toxicity of documents from class-conditional Kneser-Ney models of spelling.

Two models, of toxic and of ordinary documents, predict each letter of a word from the
letters before it. Both back off to one shared model of shorter contexts, so a letter
sequence that is rare in both classes says little about either. A document's evidence is
the difference of its log-likelihoods under the two models divided by its number of words,
over the whole text and over its two most telling words, so that an insult in a long text counts.
Many ordinary words hold a telling one by chance, so long texts are allowed what as many ordinary
words would yield beyond a text of usual length.

Counts cover every labelled document. What scoring needs of them is
one log-ratio for each letter sequence, found by a 64-bit hash, so the model grows with the
distinct sequences of those texts: by twelve bytes for each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from heapq import nlargest
from itertools import batched
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from restock.llm.words import WordCache, kept_cache, letter_words
from restock.session import cut_lineage, ship_package

ORDER = 5
DISCOUNT = 0.75
START, END = "<", ">"
ROWS_AT_ONCE = 200
BITS_FOR_A_LABEL = 16
# Odd numbers that make a sequence's hash of its letters.
MULTIPLIERS = np.random.default_rng(42).integers(1 << 62, size=ORDER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sequence_hashes(letters: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` letters from each place on."""
    places = len(letters) - length + 1
    return sum((letters[i:i + places] * MULTIPLIERS[i] for i in range(length)), np.uint64(length))


def letter_numbers(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


class SequenceRatios:
    """The log-ratio of every letter sequence that was seen."""

    def __init__(self, sequences: Sequence[str], ratios: np.ndarray):
        sequences, ratios = np.array(sequences, dtype=object), np.asarray(ratios, dtype=np.float32)
        lengths = np.array([len(sequence) for sequence in sequences], dtype=int)
        hashes = np.zeros(len(sequences), np.uint64)
        for length in np.unique(lengths):
            own = lengths == length
            hashes[own] = sequence_hashes(letter_numbers("".join(sequences[own])), length)[::length]
        order = np.argsort(hashes)
        self.hashes, self.ratios = hashes[order], ratios[order]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The log-ratios of sequences by their hashes, NaN for those never seen."""
        if not len(self.hashes):
            return np.full(len(hashes), np.nan)
        at = np.minimum(self.hashes.searchsorted(hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.ratios[at], np.nan)


@dataclass
class ToxicityModel:
    """Log-ratios of letter sequences, and the weights that turn evidence into log-odds."""

    ratios: SequenceRatios
    weights: np.ndarray
    allowance: np.ndarray  # for texts of 1, 2, 4, 8, ... words
    key: str = field(default_factory=lambda: uuid4().hex)


def word_counts(labelled: DataFrame) -> DataFrame:
    """``word``, ``toxic`` and ``ordinary``: how often each word occurs in either class of ``text``, ``toxic``."""

    def count(batches):
        for batch in batches:
            toxic, ordinary = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
                (toxic if label else ordinary).update(letter_words(text.as_py()))
            words = list(toxic.keys() | ordinary.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([toxic[w] for w in words], pa.int64()),
                 pa.array([ordinary[w] for w in words], pa.int64())], names=["word", "toxic", "ordinary"])

    counted = labelled.select("text", "toxic").mapInArrow(count, "word string, toxic long, ordinary long")
    return counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _smoothed(count: Column, lower: Column) -> Column:
    """Interpolated Kneser-Ney probability of a letter; the lower model alone where its context has no counts."""
    context = Window.partitionBy("context")
    total, kinds = F.sum(count).over(context), F.sum((count > 0).cast("long")).over(context)
    return F.when(total > 0, (F.greatest(count - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * lower) / total).otherwise(lower)


def log_ratios(words: DataFrame) -> DataFrame:
    """``sequence`` and ``ratio`` for letter sequences and for contexts, whose ratio holds for letters unseen after them."""
    padded = F.concat(F.lit(START * (ORDER - 1)), "word", F.lit(END))
    grams = (words.withColumn("padded", padded)
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("word") + 1)))
             .groupBy(F.substr("padded", F.col("at"), F.lit(ORDER)).alias("gram"))
             .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    grams = cut_lineage(grams)
    # Shorter sequences count in how many different longer ones they occur, whatever the class.
    kinds = {ORDER: grams}
    for length in range(ORDER - 1, 0, -1):
        kinds[length] = kinds[length + 1].groupBy(F.expr("substr(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
    shared = kinds[1].select("gram", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("p"))
    for length in range(2, ORDER):
        lower = shared.select(F.col("gram").alias("shorter"), F.col("p").alias("lower"))
        shared = (kinds[length].join(lower, F.expr("substr(gram, 2)") == F.col("shorter"))
                  .withColumn("context", F.substr("gram", F.lit(1), F.lit(length - 1)))
                  .select("gram", _smoothed(F.col("n"), F.col("lower")).alias("p")))
    lower = shared.select(F.col("gram").alias("shorter"), F.col("p").alias("lower"))
    longest = (grams.join(lower, F.expr("substr(gram, 2)") == F.col("shorter"))
               .withColumn("context", F.substr("gram", F.lit(1), F.lit(ORDER - 1))))
    seen = longest.select(F.col("gram").alias("sequence"), F.log(
        _smoothed(F.col("toxic"), F.col("lower")) / _smoothed(F.col("ordinary"), F.col("lower"))).alias("ratio"))

    def backoff(label):
        total = F.sum(label)
        return F.when(total > 0, DISCOUNT * F.count_if(F.col(label) > 0) / total).otherwise(1.0)

    unseen = longest.groupBy(F.col("context").alias("sequence")).agg(F.log(backoff("toxic") / backoff("ordinary")).alias("ratio"))
    return seen.union(unseen)


def word_evidence(words: Sequence[str], ratios: SequenceRatios) -> np.ndarray:
    """For each word, its log-likelihood under the toxic model less that under the ordinary one."""
    if not len(words):
        return np.zeros(0)
    letters = letter_numbers("".join(START * (ORDER - 1) + word + END for word in words))
    counts = np.array([len(word) + 1 for word in words])
    # The places of all sequences that lie within a word: as many as it has letters, and its end.
    first = np.cumsum(counts) - counts
    places = np.arange(counts.sum()) + np.repeat(np.arange(len(words)) * (ORDER - 1), counts)
    found = ratios.of(sequence_hashes(letters, ORDER)[places])
    # A context's ratio holds where the sequence is new.
    new = np.isnan(found)
    found[new] = ratios.of(sequence_hashes(letters, ORDER - 1)[places[new]])
    return np.add.reduceat(np.nan_to_num(found), first)


def document_evidence(texts: Iterable[str | None], known: WordCache, ratios: SequenceRatios) -> np.ndarray:
    """A row for each text: evidence per word over the whole text, that of its two most telling words, and its number of words."""
    rows = []
    for some in batched(texts, ROWS_AT_ONCE):
        found = [letter_words(text) for text in some]
        kinds = [set(words) for words in found]
        known.learn(set().union(*kinds), lambda words: word_evidence(words, ratios).tolist())
        for words, kind in zip(found, kinds):
            strongest = nlargest(2, map(known.__getitem__, kind))
            rows.append((sum(map(known.__getitem__, words)) / len(words), sum(strongest) / len(strongest), len(words))
                        if words else (0.0, 0.0, 0))
    return np.array(rows, dtype=float).reshape(-1, 3)


def strongest_by_chance(words: DataFrame, ratios: SequenceRatios) -> np.ndarray:
    """Evidence of the two most telling of 1, 2, 4, 8, ... words from ordinary texts."""

    @F.arrow_udf("double")
    def evidence(column: pa.Array) -> pa.Array:
        return pa.array(word_evidence(column.to_pylist(), ratios))

    level = F.round(F.greatest(F.least(evidence("word"), F.lit(100.0)), F.lit(-100.0)), 1)
    levels = (words.where("ordinary > 0").groupBy(level.alias("level")).agg(F.sum("ordinary").alias("n"))
              .orderBy(F.desc("level")).toPandas())  # 2001 rows at most
    if levels.empty:
        return np.zeros(1)
    reached = levels["n"].cumsum().to_numpy() / levels["n"].sum()
    counts = 2.0 ** np.arange(41)
    places = [reached.searchsorted(np.minimum(rank / counts, 1)).clip(max=len(levels) - 1) for rank in (1, 2)]
    return levels["level"].to_numpy()[np.array(places)].mean(axis=0)


def _at_length(values: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Values given for 1, 2, 4, 8, ... words, at other numbers of words."""
    return np.interp(np.log2(np.maximum(words, 1)), np.arange(len(values)), values)


def allowed_for(evidence: np.ndarray, allowance: np.ndarray) -> np.ndarray:
    """The two kinds of evidence of each document, less what its length yields by chance."""
    return np.column_stack([evidence[:, 0], evidence[:, 1] - _at_length(allowance, evidence[:, 2])])


def _evidence(ratios: SequenceRatios):
    key = uuid4().hex

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(document_evidence((text.as_py() for text in texts), kept_cache(key, None), ratios)), pa.list_(pa.float64()))

    return measured


def _summed(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all ``rows`` of what ``measure`` makes of their evidence and labels, ``width`` numbers."""

    def add_up(batches):
        total = np.zeros(width)
        for batch in batches:
            total += measure(batch["evidence"].flatten().to_numpy().reshape(-1, 3), batch["toxic"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["sums"])

    parts = rows.select("evidence", "toxic").mapInArrow(add_up, "sums array<double>")
    return np.array(parts.agg(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).first(), dtype=float)


def fit_weights(rows: DataFrame, allowance: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression of ``toxic`` on ``evidence`` with an intercept, last, lightly held towards zero.

    Each step adds up the slope and curvature over all rows, and only these sums reach Spark's driver.
    """

    def moments(evidence: np.ndarray, _: np.ndarray) -> np.ndarray:
        inputs = allowed_for(evidence, allowance)
        return np.concatenate([[len(inputs)], inputs.sum(axis=0), (inputs ** 2).sum(axis=0)])

    n, *sums = _summed(rows, moments, 5)
    mean, square = np.array(sums).reshape(2, 2) / n
    variance = square - mean ** 2
    spread = np.append(np.where(variance > 1e-12 * square, np.sqrt(np.maximum(variance, 0)), 1), 1)
    weights = np.zeros(3)

    def slope_and_curve(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
        inputs = np.column_stack([allowed_for(evidence, allowance), np.ones(len(evidence))]) / spread
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        return np.concatenate([inputs.T @ (labels - chance), ((inputs * (chance * (1 - chance))[:, None]).T @ inputs).ravel()])

    for _ in range(steps):
        found = _summed(rows, slope_and_curve, 12)
        move = np.clip(np.linalg.solve(found[3:].reshape(3, 3) + 0.1 * np.eye(3), found[:3] - 0.1 * weights), -2, 2)
        weights = weights + move
        if np.abs(move).max() < 1e-9:
            break
    return weights / spread


def leave_out_unlabelled(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows of ``docs`` without most of those whose ``doc_id`` isn't in ``marked``; every other row stays.

    A row is looked up in a bitmap of hashed ids, two bytes for each of ``marked``, so texts needn't move for it.
    About 6 % of the rows without a label share a bit with one that has it, and stay too.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(BITS_FOR_A_LABEL * marked.count() + 1)) + 1
    bitmaps = (marked.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap")))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(place) == F.col("bucket"))
                     & (F.getbit(byte, (position % 8).cast("int")) == 1), "left_semi")


def fit_toxicity(docs: DataFrame, labels: DataFrame, labelled_documents: int | None = None,
                 sample_rows: int | None = None) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks as toxic (1) or ordinary (0).

    Letter sequences are counted over all labelled documents, and the weights of the evidence are
    fitted on all of them. A caller may limit either to a number of documents, chosen by a hash of
    their ids. Null texts, ids and labels teach nothing; an id labelled both ways counts as toxic.
    With one class only, every document gets that class; without labels, none is toxic.

    Labelled texts are shuffled once, to count their words, and others stay where they are. The
    evidence is measured before it meets its labels. Labels grow with the documents, so they aren't broadcast.
    """
    ship_package(docs.sparkSession)

    def limited(marked: DataFrame, most: int | None) -> DataFrame:
        return marked if most is None else marked.orderBy(F.xxhash64("doc_id")).limit(most)

    marked = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = cut_lineage(limited(marked, labelled_documents))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    words = cut_lineage(word_counts(leave_out_unlabelled(texts, marked).join(marked.hint("merge"), "doc_id")))
    table = log_ratios(words).toPandas()
    ratios = SequenceRatios(table["sequence"], table["ratio"])
    chosen = limited(marked, sample_rows)
    evidence = leave_out_unlabelled(texts, chosen).select("doc_id", _evidence(ratios)("text").alias("evidence"))
    measured = cut_lineage(evidence.join(chosen.hint("merge"), "doc_id").select("evidence", F.col("toxic").cast("double").alias("toxic")))
    seen = measured.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"), F.median(F.get("evidence", F.lit(2))).alias("words")).first()
    if not seen.n or seen.toxic in (0, seen.n):
        return ToxicityModel(ratios, np.array([0.0, 0.0, 30.0 if seen.toxic else -30.0]), np.zeros(1))
    chance = strongest_by_chance(words, ratios)
    allowance = np.maximum(chance - _at_length(chance, np.array(seen.words)), 0)
    return ToxicityModel(ratios, fit_weights(measured, allowance), allowance)


def toxicity(model: ToxicityModel) -> Column:
    """The chance from 0 to 1 that ``text`` is toxic; texts without words, null ones too, have no evidence either way."""
    ratios, weights, allowance, key = model.ratios, model.weights, model.allowance, model.key

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        evidence = document_evidence((text.as_py() for text in texts), kept_cache(key, None), ratios)
        evidence = allowed_for(evidence, allowance)
        return pa.array(1 / (1 + np.exp(-np.clip(evidence @ weights[:2] + weights[2], -500, 500))))

    return score("text")
