"""Remove byte strings or word passages that occur elsewhere in the corpus, found in corpus order.

Candidates are put in suffix order by prefix-free parsing, which suits text full of copies: the
bulk of the sorting is done once on a dictionary of distinct phrases.

1. A phrase ends where the rolling hash of its last bytes has a given remainder, so equal text is
   cut into equal phrases.
2. The suffixes of the distinct phrases are ranked, and so are the suffixes of the parse, which is
   the text written as phrase numbers.
3. A position's place in corpus order is the rank of the rest of its phrase, then the rank of the
   parse from the next phrase on. Strings that start alike are neighbours, so one comparison with
   the next position finds every repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays, repeats, substring_dedup

TRIGGER = 16
PHRASE = 64


def _suffix_ranks(head: np.ndarray, left: np.ndarray, step: int) -> np.ndarray:
    """Rank every suffix of several strings laid end to end; equal suffixes share a rank.

    ``head`` orders suffixes by their first ``step`` values, and a string's end comes before any
    value. ``left`` counts the values up to that end. Each turn doubles the length compared and
    sorts only the suffixes that are still tied.
    """
    order = np.argsort(head)
    ranks = np.ones(len(head), np.int64)
    keys, base = head[order], np.ones(len(head), np.int64)
    while len(order):
        new = np.r_[True, keys[1:] != keys[:-1]]
        group = np.r_[True, base[1:] != base[:-1]]
        spot = np.arange(len(order))
        ranks[order] = base + np.maximum.accumulate(spot * new) - np.maximum.accumulate(spot * group)
        order = order[~(new & np.r_[new[1:], True])]
        order = order[left[order] >= step]
        later = np.zeros(len(order), np.int64)
        longer = left[order] > step
        later[longer] = ranks[order[longer] + step]
        keys = ranks[order] * (len(head) + 2) + later
        turn = np.argsort(keys)
        order, keys = order[turn], keys[turn]
        base = ranks[order]
        step *= 2
    return ranks


def corpus_order_matches(pieces: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each piece, which of its windows of ``length`` values start in another piece too.

    Values are bytes, or 64-bit word numbers."""
    sizes = np.array([len(p) for p in pieces])
    at = np.cumsum(np.r_[0, sizes])
    text = np.concatenate(pieces)
    raw, wide = text.tobytes(), text.itemsize
    size = min(TRIGGER, length)

    rolling = arrays.gram_hash(arrays.prefix_hash(arrays.BYTE_VALUES[text] if wide == 1 else text), size)
    trigger = np.flatnonzero(rolling % np.uint64(PHRASE) == 0)
    home = np.searchsorted(at, trigger, "right") - 1
    cuts = np.union1d(at[:-1], trigger[trigger + size <= at[home + 1]])
    home = np.searchsorted(at, cuts, "right") - 1
    ends = np.minimum(np.r_[cuts[1:], at[-1]] + size, at[home + 1])

    numbers: dict[bytes, int] = {}
    phrase = np.array([numbers.setdefault(raw[a:b], len(numbers)) for a, b in zip((cuts * wide).tolist(), (ends * wide).tolist())])
    lengths = np.array([len(p) // wide for p in numbers])
    begin = np.cumsum(np.r_[0, lengths])
    letters, codes = np.unique(np.frombuffer(b"".join(numbers), text.dtype), return_inverse=True)
    left = np.repeat(begin[1:], lengths) - np.arange(len(codes))
    head = np.zeros(len(codes), np.int64)
    # As many values as one number can hold are compared at first.
    together = int(62 / np.log2(len(letters) + 1))
    for k in range(together):
        head *= len(letters) + 1
        head[:max(0, len(codes) - k)] += np.where(left[:max(0, len(codes) - k)] > k, codes[k:] + 1, 0)
    in_phrase = _suffix_ranks(head, left, together)

    last = np.searchsorted(cuts, at[home + 1])
    in_parse = _suffix_ranks(in_phrase[begin[phrase]], last - np.arange(len(cuts)), 1)
    after = np.where(np.arange(len(cuts)) + 1 < last, np.r_[in_parse[1:], 0], 0)

    counts = np.maximum(sizes - length + 1, 0)
    first = np.cumsum(np.r_[0, counts])
    place = np.arange(first[-1]) + np.repeat(at[:-1] - first[:-1], counts)
    own = np.searchsorted(cuts, place, "right") - 1
    keys = in_phrase[begin[phrase[own]] + place - cuts[own]] * (len(cuts) + 2) + after[own]
    order = np.argsort(keys)

    step = 8 if wide == 1 and length >= 8 else 1
    eight = np.ndarray((max(0, len(raw) - 7),), "<u8", raw, 0, (1,)) if step == 8 else text
    pair = np.arange(len(order) - 1)
    for offset in [length - step, *range(0, length - step, step)]:
        pair = pair[eight[place[order[pair]] + offset] == eight[place[order[pair + 1]] + offset]]
    hit = np.zeros(len(place), bool)
    hit[order[pair]] = hit[order[pair + 1]] = True
    return [hit[a:b] for a, b in zip(first[:-1], first[1:])]


def _bytes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, bounds


def repeated_byte_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, low, high)``: byte ranges covered by strings of ``length`` bytes that also start elsewhere."""
    windows = repeats.Windows(length, min(32, length), _bytes)
    return repeats.repeated_spans(docs, windows, lambda pieces: corpus_order_matches(pieces, length), 1_000_000)


def remove_repeated_bytes(docs: DataFrame, length: int = 400, prefix: str = "", as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` added.

    The names of the added columns begin with ``prefix``. With ``as_text``, ``kept`` is a string of
    whole characters: of one that a removed string cuts through, the rest goes too.

    A byte goes if it lies in a string of ``length`` bytes that also starts at another place, in
    the same text or another; every occurrence goes, and strings are judged on the input.
    ``n_spans`` counts the separate stretches removed. ``doc_id`` must be unique. Columns of
    ``docs`` that bear one of the added names are replaced. NULL and empty texts keep b''.
    """
    added = tuple(prefix + name for name in ("kept", "n_bytes", "n_removed", "n_spans"))
    docs = docs.drop(*added)
    spans = repeats.spans_by_text(repeated_byte_spans(docs, length)).select(
        F.col("doc_id").alias("__doc"), F.col("spans").alias("__spans"))
    joined = docs.join(spans, F.col("doc_id") == F.col("__doc"), "left").drop("__doc")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary()).to_pylist()
            kept, removed, runs = [], [], []
            for raw, spans_ in zip(texts, batch.column(batch.num_columns - 1).to_pylist()):
                spans_ = spans_ or []
                gone = repeats.merge(np.array([s["low"] for s in spans_], int), np.array([s["high"] for s in spans_], int))
                edges = [0, *(x for span in gone for x in span), None]
                parts = [(raw or b"")[a:b] for a, b in zip(edges[::2], edges[1::2])]
                kept.append("".join(p.decode(errors="ignore") for p in parts) if as_text else b"".join(parts))
                removed.append(sum(b - a for a, b in gone))
                runs.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(kept, pa.string() if as_text else pa.binary()), pa.array([len(t or b"") for t in texts], pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], [*batch.schema.names[:-1], *added])

    schema = docs.schema
    for name, kind in zip(added, ("string" if as_text else "binary", "long", "long", "long")):
        schema = schema.add(name, kind)
    return joined.mapInArrow(cut, schema)


def repeated_passage_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, low, high)``: word ranges covered by runs of ``length`` words that also start elsewhere."""
    windows = repeats.Windows(length, min(8, length), substring_dedup.word_numbers)
    return repeats.repeated_spans(docs, windows, lambda pieces: corpus_order_matches(pieces, length), 150_000)


def cut_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with every passage of ``length`` words or more that also stands elsewhere cut out of ``text``.

    Words are runs without ASCII white space. Every occurrence goes, with the white space that follows
    it, and passages are judged on the input. Texts that lose nothing stay as they are, NULL included;
    what is left of the others keeps its own white space. ``doc_id`` must be a unique whole number.
    """
    spans = repeats.spans_by_text(repeated_passage_spans(docs, length)).select(
        F.col("doc_id").alias("__doc"), F.col("spans").alias("__spans"))
    joined = docs.join(spans, F.col("doc_id") == F.col("__doc"), "left").drop("__doc")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            for i, spans_ in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if spans_:
                    texts[i] = _without_words(texts[i].encode(), spans_)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return joined.mapInArrow(cut, docs.schema)


def _without_words(raw: bytes, spans: list[dict]) -> str:
    starts, _, _ = arrays.word_spans(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
    starts = np.r_[starts, len(raw)]
    gone = repeats.merge(np.array([s["low"] for s in spans]), np.array([s["high"] for s in spans]))
    edges = [0, *(starts[x] for span in gone for x in span), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
