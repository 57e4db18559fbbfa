"""Remove word passages that occur elsewhere in the corpus, found with suffix automata.

Each shard of repeated candidates gets a suffix automaton. Pieces stream past it for their
matching statistics (the longest match ending at each word) and are then added to it. Wherever
the match reaches ``length`` words, both that window and the earlier one it equals are marked.

A corpus-wide automaton has no size bound, so none is broadcast: :mod:`starloom.llm.repeats`
brings together the pieces that can match, and each task builds the automaton of its shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays, repeats


def automaton_matches(pieces: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each piece, which of its windows of ``length`` values start in another piece too."""
    follow: list[dict[int, int]] = [{}]
    link, size, ended = [-1], [0], [-1]
    at = np.cumsum([0, *map(len, pieces)])
    hit = np.zeros(at[-1] + 1, bool)

    def clone(state: int, value: int, target: int) -> int:
        new = len(size)
        follow.append(follow[target].copy())
        size.append(size[state] + 1)
        link.append(link[target])
        ended.append(ended[target])
        link[target] = new
        while state >= 0 and follow[state].get(value) == target:
            follow[state][value] = new
            state = link[state]
        return new

    for start, piece in zip(at.tolist(), pieces):
        values = piece.tolist()
        state = matched = 0
        for place, value in enumerate(values, start):
            while state and value not in follow[state]:
                state = link[state]
                matched = size[state]
            if value in follow[state]:
                state = follow[state][value]
                matched += 1
                if matched >= length:
                    while size[link[state]] >= length:
                        state = link[state]
                        matched = size[state]
                    hit[place - length + 1] = hit[ended[state] - length + 1] = True
        last = 0
        for place, value in enumerate(values, start):
            target = follow[last].get(value)
            if target is not None:
                last = target if size[target] == size[last] + 1 else clone(last, value, target)
                continue
            new = len(size)
            follow.append({})
            size.append(size[last] + 1)
            link.append(0)
            ended.append(place)
            state = last
            while state >= 0 and value not in follow[state]:
                follow[state][value] = new
                state = link[state]
            if state >= 0:
                target = follow[state][value]
                link[new] = target if size[target] == size[state] + 1 else clone(state, value, target)
            last = new
    return [hit[a:a + max(0, len(p) - length + 1)] for a, p in zip(at.tolist(), pieces)]


def word_numbers(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of a chunk of texts as numbers, and each text's range of words."""
    starts, ends, texts = arrays.word_spans(data, bounds)
    return arrays.word_hashes(data, starts, ends), texts


def repeated_word_spans(docs: DataFrame, length: int = 35) -> DataFrame:
    """``(doc_id, low, high)``: word ranges covered by windows of ``length`` words that also start elsewhere."""
    windows = repeats.Windows(length, min(8, length), word_numbers)
    return repeats.repeated_spans(docs, windows, lambda pieces: automaton_matches(pieces, length), 150_000)


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: each text without the passages that occur elsewhere.

    Words are runs without ASCII white space. A word goes if it lies in a run of ``length`` words
    that also starts at another place, in the same text or another. Every occurrence goes, and
    runs are judged on the input. ``kept`` joins the remaining words by one space. ``doc_id`` must
    be unique; other columns are ignored. NULL and empty texts have no words and keep ''.
    """
    spans = repeats.spans_by_text(repeated_word_spans(docs, length))
    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(spans, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(2).to_pylist()
            for row, data, bounds in arrays.chunks(batch.column(1)):
                starts, ends, texts = arrays.word_spans(data, bounds)
                raw, n_words, n_removed, kept = data.tobytes(), np.diff(texts), [], []
                for i in range(len(bounds) - 1):
                    words = raw[bounds[i]:bounds[i + 1]].split()
                    gone = repeats.merge(*_edges(found[row + i]))
                    for a, b in reversed(gone):
                        del words[a:b]
                    n_removed.append(sum(b - a for a, b in gone))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(n_words)), pa.array(n_words), pa.array(n_removed, pa.int64()),
                     pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def _edges(spans: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    spans = spans or []
    return np.array([s["low"] for s in spans], int), np.array([s["high"] for s in spans], int)
