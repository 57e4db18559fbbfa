"""Text quality by a generalised additive model with pairwise interactions.

Boosting goes round the features in turn. Each turn fits a shallow tree on one feature and adds it
to that feature's lookup table, then the same is done for the strongest pairs. A score is a sum of
table entries, so every part of it can be read off.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from starloom.llm import arrays
from starloom.llm.boosting import BINS, bin_edges, sigmoid, to_bins
from starloom.llm.labelled import collect_features, labelled_sample, score_texts

_UPPER, _DIGIT, _SPACE, _LETTER, _SYMBOL, _STOP = (np.zeros(256) for _ in range(6))
_UPPER[65:91] = _DIGIT[48:58] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = 1
_SPACE[[9, 10, 11, 12, 13, 32]] = 1
_STOP[[33, 46, 63]] = 1
_SYMBOL[:] = 1 - np.minimum(1, _DIGIT + _SPACE + _LETTER + _STOP)
_SYMBOL[[39, 44, 45]] = 0
FEATURES = ("log_words", "word_length", "upper", "digits", "symbols", "stops", "exclamations", "lines",
            "repeated_next", "distinct_words", "distinct_pairs", "pieces_without_letters")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _distinct(values: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    mixed = arrays.mix(values ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    _, first = np.unique(mixed, return_index=True)
    return np.bincount(owner[first], minlength=count)


def text_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The numbers named in ``FEATURES`` for each text; an empty text has zeros."""
    count = len(bounds) - 1
    size = np.maximum(1, np.diff(bounds))
    starts, ends, texts = arrays.word_spans(data, bounds)
    owner = np.repeat(np.arange(count), np.diff(texts))
    words = np.maximum(1, np.diff(texts))
    hashes = arrays.word_hashes(data, starts, ends)
    next_ = (owner[1:] == owner[:-1])
    pairs = arrays.mix(hashes[:-1] * np.uint64(3) + hashes[1:])[next_]
    letters = np.zeros(len(data) + 1)
    np.cumsum(_LETTER[data], out=letters[1:])
    bare = np.bincount(owner[letters[ends] == letters[starts]], minlength=count)
    return np.stack([
        np.log1p(np.diff(texts)), np.bincount(owner, ends - starts, count) / words,
        _sums(_UPPER[data], bounds) / size, _sums(_DIGIT[data], bounds) / size, _sums(_SYMBOL[data], bounds) / words,
        _sums(_STOP[data], bounds) / words, _sums(data == 33, bounds) / words, _sums(data == 10, bounds) / words,
        np.bincount(owner[1:][next_ & (hashes[1:] == hashes[:-1])], minlength=count) / words,
        _distinct(hashes, owner, count) / words, _distinct(pairs, owner[1:][next_], count) / words, bare / words], 1)


def _shallow(slope: np.ndarray, weight: np.ndarray, splits: int, least: float = 5.0) -> np.ndarray:
    """Values of a tree with up to ``splits`` levels over a table of one or two binned features."""
    best, cut = 1e-9, None
    if splits:
        for axis in range(slope.ndim):
            g, h = (v.sum(1 - axis if v.ndim > 1 else ()).cumsum() for v in (slope, weight))
            gain = g**2 / (h + least) + (g[-1] - g)**2 / (h[-1] - h + least) - g[-1]**2 / (h[-1] + least)
            if gain.max() > best:
                best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
    if cut is None:
        return np.full(slope.shape, slope.sum() / (weight.sum() + least))
    parts = zip(np.split(slope, [cut[1]], cut[0]), np.split(weight, [cut[1]], cut[0]))
    return np.concatenate([_shallow(g, h, splits - 1, least) for g, h in parts], cut[0])


@dataclass
class AdditiveModel:
    """Lookup tables for single features and for pairs of them."""

    edges: list[np.ndarray]
    start: float
    single: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def predict(self, features: np.ndarray) -> np.ndarray:
        bins = to_bins(features, self.edges)
        total = self.start + self.single[np.arange(bins.shape[1]), bins].sum(1)
        for (a, b), table in self.pairs.items():
            total = total + table[bins[:, a], bins[:, b]]
        return sigmoid(total)

    @staticmethod
    def fit(features: np.ndarray, label: np.ndarray, rounds: int = 60, pairs: int = 5, rate: float = 0.2) -> "AdditiveModel":
        width, edges = features.shape[1], bin_edges(features)
        bins = to_bins(features, edges)
        mean = np.clip(label.mean() if len(label) else 0.5, 1e-3, 1 - 1e-3)
        model = AdditiveModel(edges, float(np.log(mean / (1 - mean))), np.zeros((width, BINS)), {})
        score = np.full(len(label), model.start)

        def step(spots: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
            p = sigmoid(score)
            g, h = (np.bincount(spots, w, int(np.prod(shape))).reshape(shape) for w in (label - p, p * (1 - p)))
            return rate * _shallow(g, h, 2)

        for _ in range(rounds):
            for j in range(width):
                table = step(bins[:, j], (BINS,))
                model.single[j] += table
                score += table[bins[:, j]]
        spots = {(a, b): bins[:, a] * BINS + bins[:, b] for a, b in combinations(range(width), 2)}
        gain = {p: np.square(step(s, (BINS, BINS)).ravel()[s]).sum() for p, s in spots.items()}
        chosen = sorted(gain, key=gain.get, reverse=True)[:pairs]
        model.pairs = {p: np.zeros((BINS, BINS)) for p in chosen}
        for _ in range(rounds // 3):
            for p in chosen:
                table = step(spots[p], (BINS, BINS))
                model.pairs[p] += table
                score += table.ravel()[spots[p]]
        return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> AdditiveModel:
    """Learn ``labels(doc_id, quality)`` from about ``sample`` labelled texts. Only texts are inputs."""
    features, label, _ = collect_features(labelled_sample(docs, labels, "quality", sample), text_features)
    return AdditiveModel.fit(features if len(features) else np.zeros((0, len(FEATURES))), label)


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``(doc_id, score)``: how likely each whole text is of good quality, from 0 to 1.

    NULL, empty and blank texts have no words and get the score of such a text.
    """
    return score_texts(docs, lambda data, bounds: model.predict(text_features(data, bounds)))
