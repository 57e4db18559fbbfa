"""Find windows of a fixed length that start at two or more places in a corpus.

A sequence holds bytes or word numbers. Comparing every window with every other is reduced in
three steps, none of which loses a match:

1. In each window, the run of ``gram`` values with the smallest hash is its *anchor*. Equal
   windows have equal anchors at equal offsets. Neighbouring windows mostly share one, and the
   stretch that an anchor's windows cover is a *piece*; each window lies in exactly one piece.
2. Pieces are counted by (anchor, content). A piece seen twice is repeated throughout; an anchor
   with a single piece has no repeat. Copies, however many, are never compared.
3. What is left are different pieces round the same anchor. Their values are fetched once per
   piece and dealt to shards by anchor; the caller's ``search`` finds the repeated windows there.
   Anchors with more than ``shared_limit`` different pieces, such as a boilerplate line in
   millions of texts, would overfill a shard. Their pieces are dealt to chunks, and the windows of
   all chunks are counted by hash. A chunk sends each window twice at most, however many of its
   pieces hold it, so no task grows with the number of texts that share a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.tables import stored

_LOW = np.uint64((1 << 30) - 1)


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` values, ``gram`` of them in its anchor, read by ``sequence``.

    ``sequence(bytes, bounds)`` gives the values of a chunk of texts and the bounds of each text.
    """

    length: int
    gram: int
    sequence: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def cut_pieces(values: np.ndarray, bounds: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """``(text, start, end, anchor, piece)`` of each piece; start and end count from the text's start."""
    none = np.zeros(0, np.int64)
    long = np.flatnonzero(np.diff(bounds) >= windows.length)
    if not len(long):
        return none, none, none, none, none
    prefix = arrays.prefix_hash(values)
    grams = arrays.gram_hash(prefix, windows.gram)
    keys = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    owner = (arrays.sliding_min(keys, windows.length - windows.gram + 1) & _LOW).astype(np.int64)
    edge = np.zeros(len(owner) + 1, np.int8)
    edge[bounds[long]] = 1
    edge[bounds[long + 1] - windows.length + 1] -= 1
    at = np.flatnonzero(np.cumsum(edge[:-1], dtype=np.int8))
    own = owner[at]
    first = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1)])
    last = np.r_[first[1:], len(at)] - 1
    low, high = at[first], at[last] + windows.length
    text = np.searchsorted(bounds, low, "right") - 1
    return (text, low - bounds[text], high - bounds[text], grams[own[first]].view(np.int64),
            arrays.span_hash(prefix, low, high).view(np.int64))


def _pieces(docs: DataFrame, windows: Windows) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, bounds in arrays.chunks(batch.column(1)):
                text, low, high, anchor, piece = cut_pieces(*windows.sequence(data, bounds), windows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[text + row]), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)),
                     pa.array(anchor), pa.array(piece)], ["doc_id", "low", "high", "anchor", "piece"])

    return docs.mapInArrow(cut, "doc_id long, low int, high int, anchor long, piece long")


def repeated_spans(docs: DataFrame, windows: Windows, search: Callable[[list[np.ndarray]], list[np.ndarray]],
                   shard_values: int = 400_000, shared_limit: int = 5_000) -> DataFrame:
    """``(doc_id, low, high)``: spans covered by windows that also start elsewhere. Spans may overlap.

    ``docs`` has ``doc_id`` (unique) and ``text``. ``search`` gets the pieces of a shard, all
    different, and returns for each a boolean per window: whether it also starts in another.
    """
    arrays.small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = windows.length
    pieces = stored(_pieces(docs, windows), "pieces")
    kinds = stored(
        pieces.groupBy("anchor", "piece")
        .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "low", "high")).alias("one")), "piece-kinds")
    copied = pieces.join(kinds.filter("copies > 1").select("anchor", "piece"), ["anchor", "piece"], "left_semi")
    whole = copied.select("doc_id", "low", "high")

    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    open_ = kinds.join(shared, "anchor").select("anchor", "kinds", (F.col("copies") > 1).alias("copied"), "one.*")
    wanted = stored(open_.groupBy("doc_id").agg(
        F.collect_list(F.struct("low", "high", "anchor", "kinds", "copied")).alias("cuts")), "open-pieces")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, cuts = batch.column(0).to_numpy(), batch.column(2)
            flat, ends = cuts.flatten(), np.cumsum([0, *cuts.value_lengths().to_pylist()])
            low, high, anchor, kinds_, copied_ = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(5))
            for row, data, bounds in arrays.chunks(batch.column(1)):
                values, at = windows.sequence(data, bounds)
                prefix = arrays.prefix_hash(values)
                out = []
                for i in range(len(at) - 1):
                    for k in range(ends[row + i], ends[row + i + 1]):
                        piece = (ids[row + i], low[k], anchor[k], copied_[k])
                        parts = -(-int(kinds_[k]) // shared_limit)
                        first, last = at[i] + low[k], at[i] + high[k]
                        if parts == 1:
                            out.append((*piece, 1, 0, values[first:last].tobytes()))
                            continue
                        start = np.arange(first, last - size + 1)
                        hashes = arrays.span_hash(prefix, start, start + size)
                        whole_piece = arrays.span_hash(prefix, np.array([first]), np.array([last]))[0]
                        out.append((*piece, parts, int(whole_piece % np.uint64(parts)), hashes.tobytes()))
                if out:
                    names = ["doc_id", "low", "anchor", "copied", "parts", "chunk", "body"]
                    kinds_of = [pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), kinds_of)], names)

    bodies = stored(docs.join(wanted, "doc_id").select("doc_id", "text", "cuts").mapInArrow(
        fetch, "doc_id long, low int, anchor long, copied boolean, parts int, chunk int, body binary"), "piece-values")
    unit = windows.sequence(np.zeros(1, np.uint8), np.array([0, 1]))[0].dtype
    total = bodies.filter("parts = 1").agg(F.sum(F.length("body"))).first()[0] or 0
    shards = max(1, int(total / unit.itemsize / shard_values))

    def look(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "low"])
        found = search([np.frombuffer(b, unit) for b in group.body])
        out = []
        for doc, low, skip, hit in zip(group.doc_id, group.low, group.copied, found):
            if skip or not hit.any():
                continue
            turn = np.flatnonzero(np.diff(np.r_[False, hit, False]))
            out += [(doc, low + a, low + b - 1 + size) for a, b in zip(turn[::2], turn[1::2])]
        return pd.DataFrame(out, columns=["doc_id", "low", "high"])

    near = (bodies.filter("parts = 1").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
            .groupBy("shard").applyInPandas(look, "doc_id long, low int, high int"))
    return whole.unionByName(near).unionByName(_crowded_spans(bodies.filter("parts > 1"), size))


def _crowded_spans(pieces: DataFrame, size: int) -> DataFrame:
    """``(doc_id, low, high)`` for pieces round crowded anchors; ``body`` has the hashes of their windows.

    The pieces of an anchor lie in ``parts`` chunks, and their hashes are counted in as many parts.
    """
    def tally(group: pd.DataFrame) -> pd.DataFrame:
        """The hashes of a chunk by part, those that occur more than once twice."""
        hashes, times = np.unique(np.frombuffer(b"".join(group.body), np.uint64), return_counts=True)
        hashes = np.repeat(hashes, np.minimum(times, 2))
        part = (hashes % np.uint64(group.parts.iloc[0])).astype(np.int64)
        order = np.argsort(part, kind="stable")
        parts, first = np.unique(part[order], return_index=True)
        return pd.DataFrame({"anchor": group.anchor.iloc[0], "chunk": group.chunk.iloc[0], "part": parts,
                             "body": [h.tobytes() for h in np.split(hashes[order], first[1:])]})

    def common(group: pd.DataFrame) -> pd.DataFrame:
        """For each chunk, which of its hashes in this part occur more than once in all chunks."""
        hashes = [np.frombuffer(b, np.uint64) for b in group.body]
        _, spot, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        often = np.split(times[spot] > 1, np.cumsum([len(h) for h in hashes])[:-1])
        group = group[["anchor", "chunk"]].assign(body=[h[o].tobytes() for h, o in zip(hashes, often)])
        return group[group.body.str.len() > 0]

    def mark(group: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        hit = np.isin(np.frombuffer(b"".join(group.body), np.uint64), np.frombuffer(b"".join(repeated.body), np.uint64))
        out, place = [], 0
        for doc, low, skip, body in zip(group.doc_id, group.low, group.copied, group.body):
            own = np.flatnonzero(hit[place:place + len(body) // 8]) + low
            place += len(body) // 8
            out += [] if skip else [(doc, *span) for span in merge(own, own + size)]
        return pd.DataFrame(out, columns=["doc_id", "low", "high"])

    chunks = pieces.groupBy("anchor", "chunk")
    repeated = (chunks.applyInPandas(tally, "anchor long, chunk int, part int, body binary")
                .groupBy("anchor", "part").applyInPandas(common, "anchor long, chunk int, body binary"))
    return chunks.cogroup(repeated.groupBy("anchor", "chunk")).applyInPandas(mark, "doc_id long, low int, high int")


def spans_by_text(spans: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: the spans of each text in order. A text's length bounds their number."""
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("spans"))


def merge(low: np.ndarray, high: np.ndarray) -> list[tuple[int, int]]:
    """Join touching and overlapping spans, given in order of their starts."""
    out: list[tuple[int, int]] = []
    for a, b in zip(low.tolist(), high.tolist()):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out
