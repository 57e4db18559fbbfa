"""Group texts whose SimHash fingerprints differ in a few bits, searched with vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to a chosen one. By the triangle
inequality, two fingerprints ``r`` bits apart have distances at most ``r`` apart, so a fingerprint
has partners beyond a split only if it lies within ``r`` of the boundary; only then is it also sent
to the other side. Over all 64 bits, distances crowd round 32 and almost everything lies near a
boundary. The trees therefore look at one block of bits each: of ``blocks`` blocks, one holds at
most ``max_bits // blocks`` of the differing bits, so some tree brings every pair together. The
whole fingerprints are then compared.

The trees are fitted on a sample of fixed size, so with more data their leaves fill up. The rows sent
to each leaf are therefore counted first, and a crowded leaf is cut into parts that meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.components import connected_components, local_components
from starloom.llm.tables import stored

SEED = 42


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included; 0 without words.

    A-Z are lower-cased and words split at ASCII white space. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    width = min(shingle, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[k:k + 65536].view(np.uint8)).reshape(-1, 64).sum(0, np.uint32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint's 64 bits as a long."""
    arrays.small_batches(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


@dataclass(frozen=True)
class Tree:
    """Splits over the bits of ``mask``: points at distance ``near`` or less go to the first branch."""

    mask: int
    point: int = 0
    near: int = 0
    branches: tuple["Tree", "Tree"] | None = None


def grow(sample: np.ndarray, mask: int, weight: float, leaf: int) -> Tree:
    """A tree whose leaves hold about ``leaf`` fingerprints, each of ``sample`` standing for ``weight``."""
    size = len(sample) * weight
    if size > leaf and len(sample) > 8:
        best = None
        for point in sample[:: max(1, len(sample) // 5)][:5]:
            away = np.bitwise_count((sample ^ point) & np.uint64(mask))
            for near in {int(np.median(away)), int(np.median(away)) - 1}:
                share = np.mean(away <= near)
                if 0 < share < 1 and (best is None or abs(share - 0.5) < best[0]):
                    best = abs(share - 0.5), int(point), near, away <= near
        if best:
            _, point, near, first = best
            return Tree(mask, point, near, (grow(sample[first], mask, weight, leaf), grow(sample[~first], mask, weight, leaf)))
    return Tree(mask)


def visit(tree: Tree, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(leaf, rows, at home)`` for each leaf that may hold a partner within ``radius``."""
    leaf, work = 0, [(tree, np.arange(len(points)), np.ones(len(points), bool))]
    while work:
        node, rows, home = work.pop()
        if node.branches is None:
            if len(rows):
                yield leaf, rows, home
            leaf += 1
            continue
        away = np.bitwise_count((points[rows] ^ np.uint64(node.point)) & np.uint64(node.mask)).astype(np.int16)
        low, high = away <= node.near + radius, away > node.near - radius
        work.append((node.branches[0], rows[low], home[low] & (away[low] <= node.near)))
        work.append((node.branches[1], rows[high], home[high] & (away[high] > node.near)))


def close_links(points: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """For each point the first point it hangs together with over links of at most ``max_bits`` bits.

    Links have a point at ``home`` on one side. Cut into one block more than bits may differ, two
    linked points agree in some block, so only points that do are compared.
    """
    own, root = np.flatnonzero(home), np.arange(len(points))
    edges = np.linspace(0, 64, max_bits + 2).astype(int)
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        block = (points >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
        order = np.argsort(block, kind="stable")
        first, last = (np.searchsorted(block[order], block[own], side) for side in ("left", "right"))
        ends = np.cumsum(last - first)
        done = 0
        while done < len(own):
            start = ends[done - 1] if done else 0
            upto = max(done + 1, int(np.searchsorted(ends, start + 4_000_000, "right")))
            size = (last - first)[done:upto]
            x = np.repeat(own[done:upto], size)
            y = order[np.arange(size.sum()) + np.repeat(last[done:upto] - ends[done:upto] + start, size)]
            near = np.bitwise_count(points[x] ^ points[y]) <= max_bits
            root = local_components(len(points), np.r_[np.arange(len(points)), x[near]], np.r_[root, y[near]])
            done = upto
    return root


def deal(points: np.ndarray, parts: int) -> np.ndarray:
    """A part for each point, even among points that share many bits."""
    mixed = (points ^ (points >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, blocks: int = 3,
                          sample: int = 20_000, leaf: int = 2_000, crowd: int = 200_000) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: texts linked by fingerprints at most ``max_bits`` apart.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the text's own included.
    NULL, empty and blank texts have fingerprint 0 and are linked like any other. Equal
    fingerprints are compared once, however many texts bear them. The trees are fitted on about
    ``sample`` fingerprints and hold all of them. A leaf to which more than ``crowd`` are sent is cut
    into parts, and each pair of parts is compared in a task of its own. ``doc_id`` must be unique.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    unique = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc")), "unique-fingerprints")
    count = unique.count()
    share = min(1.0, sample / max(1, count))
    some = unique.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < share * 1_000_000).select("fingerprint")
    seen = np.array([r[0] for r in some.collect()], np.int64).view(np.uint64)
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    trees = [grow(seen, (1 << int(b)) - (1 << int(a)), 1 / share, leaf) for a, b in zip(edges, edges[1:])]
    radius = max_bits // blocks

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            sent = [(number, leaf_, len(rows)) for number, tree in enumerate(trees) for leaf_, rows, _ in visit(tree, points, radius)]
            columns = np.array(sent, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["tree", "leaf", "n"])

    spread = unique.repartition(count // 50_000 + 1, "fingerprint")
    crowded = spread.select("fingerprint").mapInArrow(count_rows, "tree long, leaf long, n long").groupBy("tree", "leaf").agg(
        F.sum("n").alias("n")).filter(F.col("n") > crowd).collect()
    parts_of = {(r.tree, r.leaf): -(-r.n // crowd) for r in crowded}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, docs_ = (batch.column(i).to_numpy() for i in (0, 1))
            for number, tree in enumerate(trees):
                for leaf_, rows, home in visit(tree, points.view(np.uint64), radius):
                    parts = parts_of.get((number, leaf_), 1)
                    part = deal(points[rows].view(np.uint64), parts)
                    for own, other in product(range(parts), repeat=2):
                        asks = home & (part == own)
                        met = np.flatnonzero(asks | (part == other))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(met), v, np.int32)) for v in (number, leaf_, own, other)]
                            + [pa.array(points[rows[met]]), pa.array(docs_[rows[met]]), pa.array(asks[met])],
                            ["tree", "leaf", "own", "other", "fingerprint", "doc", "home"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc")
        names = group.doc.to_numpy()
        root = close_links(group.fingerprint.to_numpy().view(np.uint64), group.home.to_numpy(), max_bits)
        own = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": names[own], "b": names[root[own]]})

    links = (spread.mapInArrow(route, "tree int, leaf int, own int, other int, fingerprint long, doc long, home boolean")
             .groupBy("tree", "leaf", "own", "other").applyInPandas(link, "a long, b long"))
    groups = connected_components(links)
    named = unique.join(groups, F.col("doc") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
