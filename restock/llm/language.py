"""The language of documents, word by word, with a linear-chain conditional random field.

A word speaks for a language by its beginning, its ending, its letter triples and itself,
if it is in the lexicon of the training sample; learned transitions say how readily one
language follows another. The forward-backward algorithm gives each word's chance of being
in each language, in the light of the whole text. A document's language is the one with
the largest share of its words, so texts that switch between languages are judged by parts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from restock.llm.words import kept_cache, letter_words
from restock.session import ship_package

SLOTS = 1 << 16
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Feature weights by slot and language, and the log-weight of each language following another."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    key: str = field(default_factory=lambda: uuid4().hex)


def word_features(word: str) -> list[int]:
    """Slots of a word's features."""
    framed = f"<{word}>"
    parts = {framed, *(framed[:n] + "*" for n in (2, 3, 4)), *("*" + framed[-n:] for n in (2, 3, 4, 5)),
             *(framed[i:i + 3] for i in range(len(framed) - 2))}
    return [crc32(part.encode()) % SLOTS for part in parts]


def chain_marginals(scores: np.ndarray, widths: np.ndarray, transitions: np.ndarray,
                    moves: np.ndarray | None = None) -> np.ndarray:
    """Each word's chance of each label by forward-backward over many texts at once.

    ``scores`` holds the log-weights of all first words, then of all second words, and so
    on; ``widths`` says how many texts have a first, second, ... word, longest texts first.
    Adds the expected label changes to ``moves`` if given.
    """
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    transfer = np.exp(transitions - transitions.max())
    starts = np.concatenate([[0], np.cumsum(widths)]).tolist()
    forward = np.empty_like(potentials)
    state = None
    for start, end in zip(starts, starts[1:]):
        here = potentials[start:end]
        state = here / len(transfer) if state is None else (state[:end - start] @ transfer) * here
        state /= state.sum(axis=1, keepdims=True)
        forward[start:end] = state
    after = np.empty((0, len(transfer)))
    for step in range(len(widths) - 1, -1, -1):
        start, end = starts[step], starts[step + 1]
        backward = np.ones((end - start, len(transfer)))
        backward[:len(after)] = after
        ahead = potentials[start:end] * backward
        if moves is not None and step:
            before = forward[starts[step - 1]:starts[step - 1] + end - start]
            total = np.einsum("ni,ij,nj->n", before, transfer, ahead)
            moves += transfer * ((before / total[:, None]).T @ ahead)
        forward[start:end] *= backward
        after = ahead @ transfer.T
        after /= after.sum(axis=1, keepdims=True)
    return forward / forward.sum(axis=1, keepdims=True)


def label_shares(texts: list[np.ndarray], transitions: np.ndarray) -> np.ndarray:
    """Each text's mean chance of each label over its words, given the words' scores; no text may be empty."""
    lengths = np.array([len(text) for text in texts])
    order = np.argsort(-lengths, kind="stable")
    widths = np.bincount(lengths)[::-1].cumsum()[::-1][1:]  # how many texts have a word at each step
    starts = np.concatenate([[0], np.cumsum(widths)[:-1]])
    steps = np.concatenate([np.arange(n) for n in lengths[order]])
    places = starts[steps] + np.repeat(np.arange(len(texts)), lengths[order])
    scores = np.empty((len(places), len(transitions)))
    scores[places] = np.concatenate([texts[i] for i in order])
    chances = chain_marginals(scores, widths, transitions)[places]
    firsts = np.concatenate([[0], np.cumsum(lengths[order])[:-1]])
    shares = np.empty((len(texts), len(transitions)))
    shares[order] = np.add.reduceat(chances, firsts) / lengths[order, None]
    return shares


def fit_chain(passages: dict[str, list[list[str]]], steps: int = 300, batch: int = 64, length: int = 32,
              seed: int = 11) -> LanguageModel:
    """Learn from word lists by language, by stochastic ascent of the conditional likelihood.

    Training texts are runs of words from passages of changing languages, so that the model
    also learns where a text may switch.
    """
    languages = sorted(passages)
    count, random = len(languages), np.random.default_rng(seed)
    features = {word: word_features(word) for texts in passages.values() for text in texts for word in text}
    weights, transitions = np.zeros((SLOTS, count)), np.zeros((count, count))
    squares, moved = np.full((SLOTS, count), 1e-3), np.full((count, count), 1e-3)
    for _ in range(steps):
        words, labels = [], []
        for _ in range(batch):
            run: list[tuple[str, int]] = []
            while len(run) < length:
                label = int(random.integers(count))
                text = passages[languages[label]][random.integers(len(passages[languages[label]]))]
                at = random.integers(len(text))
                run += [(word, label) for word in text[at:at + int(random.geometric(1 / 16))]]
            words.append([word for word, _ in run[:length]])
            labels.append([label for _, label in run[:length]])
        slots = [features[text[step]] for step in range(length) for text in words]
        truth = np.array(labels).T.ravel()
        rows = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
        columns = np.concatenate(slots)
        scores = np.stack([np.bincount(rows, weights[columns, k], len(slots)) for k in range(count)], axis=1)
        expected = np.zeros_like(transitions)
        miss = -chain_marginals(scores, np.full(length, batch), transitions, expected)
        miss[np.arange(len(truth)), truth] += 1
        slope = np.stack([np.bincount(columns, miss[rows, k], SLOTS) for k in range(count)], axis=1) / batch
        observed = np.zeros_like(transitions)
        np.add.at(observed, (truth[:-batch], truth[batch:]), 1)
        turn = (observed - expected) / batch
        squares += slope ** 2
        moved += turn ** 2
        weights += 0.3 * slope / np.sqrt(squares)
        transitions += 0.3 * turn / np.sqrt(moved)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def fit_language(docs: DataFrame, per_language: int = 300, passage_letters: int = 4000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``.

    The sample is a passage of up to ``passage_letters`` characters from each of up to
    ``per_language`` documents of every language, chosen by a hash. Rows whose id, text or
    language is null teach nothing. Without any, every text is undetermined.
    """
    ship_package(docs.sparkSession)
    order = F.xxhash64("doc_id")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(order))
    chosen = (docs.where("doc_id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
              .withColumn("turn", turn).where(F.col("turn") <= per_language).select("doc_id", "lang"))
    start = F.pmod(order, F.greatest(F.length("text") - passage_letters, F.lit(1))).cast("int") + 1
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # so many rows for each language
              .select("lang", F.substr("text", start, F.lit(passage_letters)).alias("text")).collect())
    passages: dict[str, list[list[str]]] = {}
    for row in sorted(sample):
        if words := letter_words(row["text"]):
            passages.setdefault(row["lang"], []).append(words)
    return fit_chain(passages) if passages else LanguageModel([], np.zeros((SLOTS, 0)), np.zeros((0, 0)))


def language(model: LanguageModel, words_at_once: int = 200_000) -> Column:
    """``lang`` and ``score``, its share of the words, of ``text``; ``und`` and 0 where it is null or has no letter."""
    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        known = kept_cache(model.key, lambda word: model.weights[word_features(word)].sum(axis=0).tobytes())
        found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        waiting: list[tuple[int, np.ndarray]] = []

        def settle():
            shares = label_shares([values for _, values in waiting], model.transitions)
            for (at, _), share in zip(waiting, shares):
                best = int(share.argmax())
                found[at], scores[at] = model.languages[best], min(1.0, share[best])
            waiting.clear()

        size = 0
        # Texts of like length go together, so that few steps are taken for a few long ones.
        for at in np.argsort([len(text.as_py() or "") for text in texts]).tolist():
            words = letter_words(texts[at].as_py())
            if not words or not model.languages:
                continue
            values = np.frombuffer(b"".join(map(known.__getitem__, words)), np.float32)
            waiting.append((at, values.reshape(len(words), -1)))
            if (size := size + len(words)) >= words_at_once:
                settle()
                size = 0
        if waiting:
            settle()
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores)], names=["lang", "score"])

    return identify("text")
