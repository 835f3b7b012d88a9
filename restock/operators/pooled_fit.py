"""Linear quantile regression over more rows than one task can hold.

The mean pinball loss is convex in the few weights, so cutting planes find its least
value: the loss and its slope at any weights bound it from below everywhere. Each pass
over the rows adds these up at a few new weights for every model, and the driver, which
holds nothing but the sums, picks the next weights from the bounds. A model is done when
its best loss is proven to be close to the least one.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.session import ship_package

CLOSE_ENOUGH = 5e-4
ZERO_LOSS = 5e-7
MOST_PASSES = 100
log = logging.getLogger(__name__)


@dataclass
class PooledModel:
    """One model's rows, scales and bounds; weights are the intercept's, then one for each input, all scaled to targets and inputs of size 1."""

    target: str
    quantile: float
    n: int
    scale: np.ndarray
    cuts: list[np.ndarray] = field(default_factory=list)
    weights: np.ndarray | None = None
    loss: float = np.inf
    done: bool = False

    def add(self, weights: np.ndarray, loss: float, slope: np.ndarray) -> None:
        """Take in the mean loss at ``weights``, in units of the target, and its slope."""
        if loss < self.loss:
            self.weights, self.loss = weights, loss
        self.cuts.append(np.append(slope, loss - slope @ weights))

    def next_weights(self) -> list[np.ndarray]:
        """Weights to try next, none once the best loss is close to the bound or to 0."""
        if self.loss <= ZERO_LOSS:
            self.done = True
            return []
        bound, path = lowest_bound(np.array(self.cuts), self.loss)
        self.done = self.loss - bound <= max(CLOSE_ENOUGH * self.loss, ZERO_LOSS)
        return [] if self.done else path


def lowest_bound(cuts: np.ndarray, best: float, reach: float = 1e3) -> tuple[float, list[np.ndarray]]:
    """The least value of the highest of the planes ``cuts`` (slopes, then height at 0), and weights on the way there.

    A logarithmic barrier keeps the way in the middle of what the planes leave open; its first points cut that region
    in half, its last ones are near the planes' lowest point. Weights stay within ``reach``.
    """
    unit = cuts[0, -1]  # the loss of weights 0
    slopes, heights = cuts[:, :-1] / unit, cuts[:, -1] / unit
    k = slopes.shape[1]
    # Rows of A x <= b over x = (weights, level): the level lies above every plane, and the weights within reach.
    A = np.vstack([np.column_stack([slopes, -np.ones(len(slopes))]), np.eye(k, k + 1), -np.eye(k, k + 1)])
    b = np.concatenate([-heights, np.full(2 * k, reach)])
    x = np.append(np.zeros(k), heights.max() + 1.0)
    goal = np.eye(k + 1)[k]
    push, path = 1.0, []
    while True:
        for _ in range(50):
            slack = b - A @ x
            gradient = push * goal + A.T @ (1 / slack)
            curve = (A / slack[:, None] ** 2).T @ A
            size = np.sqrt(np.diag(curve))
            step = -np.linalg.solve(curve / np.outer(size, size) + 1e-13 * np.eye(k + 1), gradient / size) / size
            decrease = -gradient @ step
            x = x + step / (1 + np.sqrt(max(decrease, 0.0)))
            if decrease < 1e-6:
                break
        path.append(x[:k].copy())
        above = 1.1 * len(b) / push  # how far the level can be above the planes' lowest point
        if above <= max(CLOSE_ENOUGH * best, ZERO_LOSS) / unit / 8:
            break
        push *= 8
    bound = x[k] - above
    return bound * unit, path


def _sums(inputs: list[str], trials: list[tuple[int, str, float, np.ndarray]]):
    """Partial sums for each trial (its number, target, quantile and unscaled weights): loss, then the inputs weighted by the loss's slope."""
    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(trials), len(inputs) + 2))
        for frame in frames:
            X = np.column_stack([np.ones(len(frame)), frame[inputs].to_numpy(float)])
            for at, (_, target, q, weights) in enumerate(trials):
                error = frame[target].to_numpy(float) - X @ weights
                known = ~np.isnan(error)
                pull = np.where(error[known] < 0, q - 1, q)
                totals[at, 0] += pull @ error[known]
                totals[at, 1:] -= pull @ X[known]
        yield pd.DataFrame({"trial": [number for number, *_ in trials], "sums": list(totals)})
    return add_up


def fit_pooled(rows: DataFrame, inputs: Sequence[str], targets: Sequence[str], quantiles: Sequence[float]) -> list[PooledModel]:
    """For each target and quantile, the linear function of ``inputs`` whose mean pinball loss over all rows is at most 0.05% above the least.

    ``rows`` are read once for each pass, so they should be stored. Rows with a NULL target don't count for its models, inputs
    are never NULL, and a target without any rows has no model.
    """
    ship_package(rows.sparkSession)
    inputs = list(inputs)
    sizes = rows.agg(*[F.struct(F.count(t).alias("n"), F.avg(F.abs(t)).alias("size")).alias(t) for t in targets],
                     *[F.avg(F.abs(x)).alias(x) for x in inputs]).first()
    scale = np.array([1.0] + [sizes[x] or 1.0 for x in inputs])
    models = [PooledModel(t, float(q), sizes[t].n, (sizes[t].size or 1.0) / scale) for t in targets if sizes[t].n for q in quantiles]
    trials = [(m, np.zeros(len(scale))) for m in models]
    for _ in range(MOST_PASSES):
        if not trials:
            break
        asked = [(number, m.target, m.quantile, w * m.scale) for number, (m, w) in enumerate(trials)]
        partial = rows.select(*inputs, *targets).mapInPandas(_sums(inputs, asked), "trial int, sums array<double>")
        added = partial.groupBy("trial").agg(*[F.sum(F.get("sums", F.lit(i))) for i in range(len(scale) + 1)])
        for number, loss, *slope in added.collect():
            model, weights = trials[number]
            model.add(weights, loss / model.n, np.array(slope) * model.scale / model.n)
        trials = [(m, w) for m in models if not m.done for w in m.next_weights()]
    if trials:
        log.warning("%d pooled models are not proven to be close to the least loss", len({id(m) for m, _ in trials}))
    return models
