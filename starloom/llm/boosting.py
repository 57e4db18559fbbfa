"""Boosted trees over binned features, small enough to fit on a bounded sample in one process."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def bin_edges(features: np.ndarray, bins: int = BINS) -> list[np.ndarray]:
    """Cuts between quantiles, per feature; features with few values get a cut between each."""
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    edges = []
    for column in features.T:
        values = np.unique(column)
        spots = np.unique(np.r_[np.quantile(column, cuts), np.quantile(values, cuts)]) if len(values) > bins else values[:-1]
        edges.append(spots[np.unique(np.linspace(0, len(spots) - 1, min(len(spots), bins - 1)).astype(int))] if len(spots) else spots)
    return edges


def to_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, features.T)], 1)


@dataclass
class BoostedTrees:
    """Complete trees of ``depth`` splits; node ``i`` has the children ``2i+1`` and ``2i+2``."""

    edges: list[np.ndarray]
    depth: int
    start: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def _leaf(self, bins: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(bins), int), np.arange(len(bins))
        for _ in range(self.depth):
            node = 2 * node + 1 + (bins[rows, feature[node]] > cut[node])
        return node - (2**self.depth - 1)

    def raw(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of label 1."""
        bins = to_bins(features, self.edges)
        return self.start + sum((v[self._leaf(bins, f, c)] for f, c, v in self.trees), np.zeros(len(bins)))

    @staticmethod
    def fit(features: np.ndarray, label: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3,
            least: float = 5.0) -> "BoostedTrees":
        """``least`` is the penalty that keeps leaves with few rows near zero."""
        edges = bin_edges(features)
        bins, width = to_bins(features, edges), features.shape[1]
        mean = np.clip(label.mean(), 1e-3, 1 - 1e-3)
        model = BoostedTrees(edges, depth, float(np.log(mean / (1 - mean))), [])
        score = np.full(len(label), model.start)
        for _ in range(trees):
            p = sigmoid(score)
            slope, weight = label - p, p * (1 - p)
            feature, cut = np.zeros(2**depth - 1, int), np.full(2**depth - 1, BINS)
            node = np.zeros(len(label), int)
            for level in range(depth):
                first, count = 2**level - 1, 2**level
                spot = node - first
                best = np.full(count, 1e-6)
                for j in range(width):
                    g, h = (np.bincount(spot * BINS + bins[:, j], w, count * BINS).reshape(count, BINS).cumsum(1)
                            for w in (slope, weight))
                    gain = g**2 / (h + least) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + least) - g[:, -1:]**2 / (h[:, -1:] + least)
                    top = gain.argmax(1)
                    better = gain[np.arange(count), top] > best
                    best[better] = gain[np.arange(count), top][better]
                    feature[first:first + count][better] = j
                    cut[first:first + count][better] = top[better]
                node = 2 * node + 1 + (bins[np.arange(len(bins)), feature[node]] > cut[node])
            leaf = node - (2**depth - 1)
            value = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, weight, 2**depth) + least / 5)
            model.trees.append((feature, cut, value))
            score += value[leaf]
        return model


def isotonic(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing step fit of ``label`` on ``score``, for ``np.interp``."""
    order = np.argsort(score, kind="stable")
    blocks: list[list[float]] = []
    for x, y in zip(score[order].tolist(), label[order].tolist()):
        blocks.append([y, 1.0, x, x])
        while len(blocks) > 1 and (blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1] or blocks[-2][3] == blocks[-1][2]):
            total, count, _, high = blocks.pop()
            blocks[-1][0] += total
            blocks[-1][1] += count
            blocks[-1][3] = high
    rows = [(x, total / count) for total, count, low, high in blocks for x in ((low, high) if high > low else (low,))]
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
