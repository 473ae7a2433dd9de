"""A mixture of normal distributions, fitted by expectation-maximisation.

Starts are tried on a bounded sample, drawn by a hash of the id. The best one is then refined
on all rows until the probabilities hardly change. Each round is one pass that sends
only sums to the driver: a few numbers per component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Added to the diagonal of each covariance, so that equal points can't form an endless peak.
RIDGE = 0.01


@dataclass(frozen=True)
class Mixture:
    weights: np.ndarray  # (k,)
    means: np.ndarray  # (k, d)
    covariances: np.ndarray  # (k, d, d), ridge included

    def log_densities(self, x: np.ndarray) -> np.ndarray:
        """(n, k): logarithm of each component's weighted density at each point."""
        out = np.empty((len(x), len(self.weights)))
        for j, (weight, mean, covariance) in enumerate(zip(self.weights, self.means, self.covariances, strict=True)):
            root = np.linalg.cholesky(covariance)
            z = np.linalg.solve(root, (x - mean).T)
            out[:, j] = np.log(max(weight, 1e-300)) - np.log(np.diag(root)).sum() - 0.5 * (z * z).sum(axis=0) - 0.5 * x.shape[1] * np.log(2 * np.pi)
        return out

    def probabilities(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(n, k) probabilities of the components, and the log density of each point."""
        logs = self.log_densities(x)
        top = logs.max(axis=1, keepdims=True)
        shares = np.exp(logs - top)
        total = shares.sum(axis=1, keepdims=True)
        return shares / total, (top + np.log(total))[:, 0]


def moments(x: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """(k, 1 + d + d * d): each component's sums of probabilities, values and products of values."""
    products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
    return probabilities.T @ np.concatenate([np.ones((len(x), 1)), x, products], axis=1)


def from_moments(sums: np.ndarray, dimensions: int) -> Mixture:
    total = np.maximum(sums[:, 0], 1e-12)
    means = sums[:, 1:dimensions + 1] / total[:, None]
    squares = (sums[:, dimensions + 1:] / total[:, None]).reshape(-1, dimensions, dimensions)
    return Mixture(total / total.sum(), means, squares - means[:, :, None] * means[:, None, :] + RIDGE * np.eye(dimensions))


def _improved(model: Mixture, x: np.ndarray, rounds: int, least_gain: float) -> tuple[Mixture, float]:
    before = -np.inf
    for _ in range(rounds):
        shares, logs = model.probabilities(x)
        if logs.mean() - before < least_gain:
            break
        before = logs.mean()
        model = from_moments(moments(x, shares), x.shape[1])
    return model, before


def fit_sample(x: np.ndarray, k: int, seed: int, starts: int = 8) -> Mixture:
    """The likeliest of several fits, each from centres that were drawn far from each other."""
    random = np.random.default_rng(seed)
    fits = []
    for _ in range(starts):
        centres = x[random.integers(len(x))][None]
        while len(centres) < k:
            far = ((x[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1) + 1e-12
            centres = np.concatenate([centres, x[random.choice(len(x), p=far / far.sum())][None]])
        nearest = ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        fits.append(_improved(from_moments(moments(x, np.eye(k)[nearest]), x.shape[1]), x, 40, 1e-4))
    return _improved(max(fits, key=lambda f: f[1])[0], x, 1000, 1e-7)[0]


def _refined(points: DataFrame, model: Mixture, former: Mixture) -> tuple[Mixture, float, float]:
    """The next model, the mean change of probabilities since ``former``, and the mean log density."""
    k, dimensions = model.means.shape

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(k * (1 + dimensions + dimensions**2) + 2)
        for frame in frames:
            if len(frame):
                x = np.stack(frame["x"])
                shares, logs = model.probabilities(x)
                change = np.abs(shares - former.probabilities(x)[0]).sum()
                total += np.concatenate([moments(x, shares).ravel(), [change, logs.sum()]])
        yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    rows = points.select("x").mapInPandas(sums, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    total = np.array([r["value"] for r in rows])
    parts = total[:-2].reshape(k, -1)
    return from_moments(parts, dimensions), total[-2] / parts[:, 0].sum(), total[-1] / parts[:, 0].sum()


def fit_mixture(points: DataFrame, k: int, seed: int = 42, sample: int = 20_000, settled: float = 0.002, rounds: int = 200) -> Mixture:
    """Fit ``k`` components to points (id, x), of which there has to be at least one.

    ``sample`` bounds the rows used to find a start. Ends once a round changes a point's
    probabilities by no more than ``settled`` on average, summed over the components.
    """
    drawn = points.orderBy(F.xxhash64("id"), "id").limit(sample).select("x").toPandas()
    former = fit_sample(np.stack(drawn["x"]), k, seed)
    model, _, _ = _refined(points, former, former)
    for _ in range(rounds):
        following, change, _ = _refined(points, model, former)
        if change <= settled:
            break
        former, model = model, following
    return model


def with_probabilities(points: DataFrame, model: Mixture) -> DataFrame:
    """Rows (id, probabilities, prediction); the prediction is the likeliest component, the first on ties."""

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                shares, _ = model.probabilities(np.stack(frame["x"]))
                yield pd.DataFrame({"id": frame["id"], "probabilities": list(shares), "prediction": shares.argmax(axis=1)})

    return points.select("id", "x").mapInPandas(scored, "id bigint, probabilities array<double>, prediction int")
