"""Toxic texts by gradient-boosted trees over dense features, with isotonic calibration.

The words that mark abuse are learned from labelled texts, whole or by their first letters, so that
inflected forms and other languages count. Features are how densely such words stand, how near they
are to a second-person pronoun, and the shares of capitals, punctuation and disguised spellings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.boosting import BoostedTrees, isotonic
from starloom.llm.labelled import collect_features, labelled_sample, score_texts

#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "toi",
                 "te", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "usted", "ustedes", "vosotros")
#: Characters that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
STEMS = (4, 5, 7)
NEAR = 5

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
for _from, _to in DISGUISES.items():
    _PLAIN[ord(_from)] = ord(_to)
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_DISGUISE = np.zeros(256, bool)
_DISGUISE[[ord(c) for c in DISGUISES]] = True


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its owner, a column of hashes (the word, then its stems; 0 if too short), and whether
    it mixes letters with characters that stand for them."""
    inside = _LETTER[data] | _DISGUISE[data]
    blank = np.where(inside, _PLAIN[data], np.uint8(32))
    starts, ends, texts = arrays.word_spans(blank, bounds)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(texts))
    prefix = arrays.prefix_hash(arrays.BYTE_VALUES[blank])
    columns = [arrays.span_hash(prefix, starts, ends) | np.uint64(1)]
    for k, size in enumerate(STEMS, 1):
        stem = arrays.mix(arrays.span_hash(prefix, starts, np.minimum(starts + size, ends)) + np.uint64(k)) | np.uint64(1)
        columns.append(np.where(ends - starts >= size, stem, np.uint64(0)))
    count = np.zeros((2, len(data) + 1))
    np.cumsum([_LETTER[data], _DISGUISE[data]], axis=1, out=count[:, 1:])
    letters, marks = count[:, ends] - count[:, starts]
    return owner, np.stack(columns, 1), (letters > 0) & (marks > 0)


def _hash(words: tuple[str, ...]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = arrays.word_spans(data, np.array([0, len(data)]))
    return np.sort(arrays.word_hashes(data, starts, ends) | np.uint64(1))


_SECOND = _hash(SECOND_PERSON)


def _in(sorted_: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_):
        return np.zeros(values.shape, bool)
    return sorted_[np.minimum(np.searchsorted(sorted_, values), len(sorted_) - 1)] == values


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    trees: BoostedTrees | None = None
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Densities are per word of the text; an empty text has zeros."""
        count = len(bounds) - 1
        owner, terms, mixed = _terms(data, bounds)
        words = np.maximum(1, np.bincount(owner, minlength=count))
        per = lambda hits: np.bincount(owner, hits, count)
        known = _in(self.lexicon, terms)
        hit, person = known.any(1), _in(_SECOND, terms[:, 0])
        seen = np.r_[0, np.cumsum(person)]
        spot, last = np.arange(len(owner)), np.cumsum(np.bincount(owner, minlength=count))
        low = np.maximum(spot - NEAR, (last - np.bincount(owner, minlength=count))[owner])
        near = hit & (seen[np.minimum(spot + NEAR + 1, last[owner])] > seen[low])
        size = np.maximum(1, np.diff(bounds))
        def share(mask: np.ndarray) -> np.ndarray:
            total = np.r_[0, np.cumsum(mask)]
            return total[bounds[1:]] - total[bounds[:-1]]
        marks = ~(_LETTER[data] | (data <= 32) | ((data >= 48) & (data < 58)))
        return np.stack([per(hit), per(hit) / words, per(known[:, 0]), per(known[:, 1:].any(1)), per(near), per(person) / words,
                         share((data >= 65) & (data < 91)) / size, share(marks) / size, share(data == 33) / size,
                         per(mixed) / words, per(mixed & hit)], 1)

    def predict(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        if self.trees is None:
            return np.zeros(len(bounds) - 1)
        return np.interp(self.trees.raw(self.features(data, bounds)), *self.steps)


def learn_lexicon(sample: DataFrame, least: int = 5, ratio: float = 30.0) -> np.ndarray:
    """Hashes of words and stems that at least ``least`` toxic texts hold, and ``ratio`` times as many
    of the toxic texts as of the others. The sample bounds their number."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for row, data, bounds in arrays.chunks(batch.column(0)):
                owner, terms, _ = _terms(data, bounds)
                pairs = np.stack([np.repeat(owner, terms.shape[1]).astype(np.uint64), terms.ravel()], 1)
                pairs = pairs[pairs[:, 1] != 0]
                order = np.lexsort(pairs.T)
                pairs = pairs[order][np.r_[True, (np.diff(pairs[order], axis=0) != 0).any(1)][:len(order)]]
                toxic = labels[row + pairs[:, 0].astype(int)]
                terms, spot = np.unique(pairs[:, 1], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.array(np.bincount(spot, toxic, len(terms))),
                     pa.array(np.bincount(spot, 1 - toxic, len(terms)))], ["term", "bad", "good"])

    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    counts = sample.select("text", "label").mapInArrow(distinct, "term long, bad double, good double")
    found = (counts.groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
             .filter((F.col("bad") >= least) & (F.col("bad") * good >= ratio * bad * (F.col("good") + 1)))
             .select("term").collect())
    return np.sort(np.array([r[0] for r in found], np.int64).view(np.uint64))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 30_000) -> ToxicityModel:
    """Learn ``labels(doc_id, toxic)`` from about ``sample`` labelled texts. Only texts are inputs.

    One half of the sample gives a lexicon, with which the other fits the trees, a fifth of it the
    calibration; texts are then scored with a lexicon from the whole sample. Without both labels nothing can be learned, and every text scores 0.
    """
    arrays.small_batches(docs.sparkSession)
    chosen = labelled_sample(docs, labels, "toxic", sample)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    model = ToxicityModel(learn_lexicon(chosen.filter(half == 0)))
    features, label, _ = collect_features(chosen.filter(half == 1), model.features)
    if len(set(label)) < 2:
        return model
    held = np.arange(len(label)) % 5 == 0
    if len(set(label[held])) < 2 or len(set(label[~held])) < 2:
        held[:] = True
    trees = BoostedTrees.fit(features[~held] if not held.all() else features, label[~held] if not held.all() else label)
    return ToxicityModel(learn_lexicon(chosen), trees, isotonic(trees.raw(features[held]), label[held]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)``: how likely each whole text is toxic, from 0 to 1. NULL is read as ''."""
    return score_texts(docs, model.predict)
