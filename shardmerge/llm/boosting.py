"""Small gradient-boosted trees and isotonic calibration in numpy.

They fit a bounded labelled sample in memory; the fitted objects are plain
arrays that Spark ships to the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of equal depth: one row of splits and leaves per tree."""

    base: float
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - (2**self.depth - 1)]
        return total


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, ridge: float = 1.0, least: float = 2.0) -> Trees:
    """Boost trees on the logistic loss, with splits taken between quantile bins."""
    n, d = x.shape
    prior = (y.sum() + 1) / (n + 2)
    base = float(np.log(prior / (1 - prior)))
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(1) for j in range(d)]
    coded = np.stack([np.searchsorted(c, x[:, j], "left") for j, c in enumerate(cuts)], 1) if d else np.zeros((n, 0), int)
    inner = 2**depth - 1
    out = Trees(base, depth, np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1)))
    z = np.full(n, base)
    for t in range(rounds):
        p = _sigmoid(z)
        grad, hess = y - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            for k in range(2**level - 1, 2 ** (level + 1) - 1):
                own = np.flatnonzero(node == k)
                g, h = grad[own], hess[own]
                best = 1e-6
                for j, c in enumerate(cuts):
                    left_g = np.cumsum(np.bincount(coded[own, j], g, len(c) + 1))[:-1]
                    left_h = np.cumsum(np.bincount(coded[own, j], h, len(c) + 1))[:-1]
                    right_g, right_h = g.sum() - left_g, h.sum() - left_h
                    gain = left_g**2 / (left_h + ridge) + right_g**2 / (right_h + ridge) - g.sum() ** 2 / (h.sum() + ridge)
                    gain[(np.minimum(left_h, right_h) < least * 1e-2)] = 0
                    if len(gain) and gain.max() > best:
                        best, out.feature[t, k], out.threshold[t, k] = gain.max(), j, c[gain.argmax()]
            node = 2 * node + 1 + (x[np.arange(n), out.feature[t, node]] > out.threshold[t, node])
        leaves = node - inner
        out.leaf[t] = rate * np.bincount(leaves, grad, inner + 1) / (np.bincount(leaves, hess, inner + 1) + ridge)
        z += out.leaf[t, leaves]
    return out


@dataclass
class Isotonic:
    """A non-decreasing map from scores to probabilities."""

    at: np.ndarray
    value: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.at, self.value)


def fit_isotonic(scores: np.ndarray, y: np.ndarray) -> Isotonic:
    """Pool adjacent violators; each pool's rate is drawn a little to the mean."""
    if not len(y):
        return Isotonic(np.zeros(1), np.zeros(1))
    pools: list[list[float]] = []  # rows, positives, sum of scores
    for s, v in sorted(zip(scores.tolist(), y.tolist(), strict=True)):
        pools.append([1, v, s])
        while len(pools) > 1 and (pools[-2][1] / pools[-2][0] >= pools[-1][1] / pools[-1][0] or pools[-2][2] / pools[-2][0] == pools[-1][2] / pools[-1][0]):
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    mean = float(y.mean())
    value = np.array([(p + mean) / (n + 1) for n, p, _ in pools])
    return Isotonic(np.array([s / n for n, _, s in pools]), np.maximum.accumulate(value))
