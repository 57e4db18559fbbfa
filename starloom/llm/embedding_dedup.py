"""Link embeddings that point the same way, found with Euclidean p-stable hashing.

Unit vectors are projected on random directions and the projections cut into steps of equal width;
one table's key joins several of them. Near vectors often fall into the same steps, distant ones
seldom do in all. Vectors that share a key in some table are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components, local_components
from starloom.llm.tables import stored
from starloom.operators.broadcast import small_side

WIDTH = 2.0
#: Vectors compared in one group, give or take a crowded bucket.
SHARD = 10_000


def same_step(distance: float, width: float = WIDTH) -> float:
    """Chance that two vectors ``distance`` apart fall into the same step of a random projection."""
    t = width / distance
    return math.erf(t / math.sqrt(2)) - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


@dataclass(frozen=True)
class Hashing:
    """``tables`` keys of ``projections`` steps each for vectors of ``size`` components."""

    size: int
    tables: int
    projections: int
    seed: int = 7

    @staticmethod
    def plan(rows: int, size: int, cosine: float, miss: float = 0.02, company: int = 64) -> "Hashing":
        """So many projections that about ``company`` unrelated vectors share a key, and so many
        tables that a pair at exactly ``cosine`` is missed with a chance of at most ``miss``."""
        near, far = same_step(math.sqrt(2 - 2 * cosine)), same_step(math.sqrt(2))
        projections = max(4, math.ceil(math.log(max(2, rows / company)) / -math.log(far)))
        return Hashing(size, math.ceil(math.log(miss) / math.log(1 - near**projections)), projections)

    def keys(self, units: np.ndarray) -> np.ndarray:
        """An int64 key for each vector and table."""
        rng = np.random.default_rng(self.seed)
        axes = rng.standard_normal((self.size, self.tables * self.projections))
        steps = np.floor((units @ axes + rng.uniform(0, WIDTH, axes.shape[1])) / WIDTH).astype(np.int64)
        odd = rng.integers(1, 2**62, axes.shape[1]) * 2 + 1
        return (steps * odd).reshape(len(units), self.tables, self.projections).sum(2)


def _units(vectors: list[bytes] | pd.Series) -> np.ndarray:
    raw = np.array([np.frombuffer(v, np.float64) for v in vectors])
    raw = raw / np.abs(raw).max(1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def linked_embeddings(table: DataFrame, cosine: float = 0.9, bucket: int = 4_000) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``table(vec_id, embedding)``.

    Two vectors are linked if their cosine, in double precision, is at least ``cosine``.
    ``n_links`` counts the others linked directly; ``component_id`` is the smallest ``vec_id``
    reachable over links and ``kept`` marks that row. NULL, empty or zero vectors and those with
    NULL or non-finite components have no links, nor have vectors of different sizes.

    Equal vectors are compared once. A key shared by more than ``bucket`` vectors is dealt into
    parts, and every pair of parts is compared in a task of its own. ``vec_id`` must be unique.
    """
    values = F.col("embedding").cast("array<double>")
    good = F.coalesce(F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                      & F.exists(values, lambda x: x != 0), F.lit(False))
    table = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(good, values).alias("v"))
    unique = stored(table.filter("v is not null").groupBy("v").agg(
        F.min("vec_id").alias("one"), F.count("*").alias("copies")), "unique-vectors")
    sizes = {r[0]: r[1] for r in unique.groupBy(F.size("v")).count().collect()}
    plans = {size: Hashing.plan(rows, size, cosine) for size, rows in sizes.items()}

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ones, copies = batch.columns
            lengths = vectors.value_lengths().to_numpy()
            flat, ends = vectors.flatten().to_numpy(), np.r_[0, np.cumsum(lengths)]
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                raw = [flat[ends[i]:ends[i + 1]].tobytes() for i in rows]
                keys = plans[int(size)].keys(_units(raw))
                yield pa.RecordBatch.from_arrays(
                    [ones.take(pa.array(rows)), copies.take(pa.array(rows)), pa.array(raw, pa.binary()),
                     pa.array(list(keys), pa.list_(pa.int64()))], ["one", "copies", "raw", "keys"])

    hashed = stored(unique.mapInArrow(keyed, "one long, copies long, raw binary, keys array<long>"), "vector-keys")
    spots = hashed.select(F.posexplode("keys").alias("t", "key"), F.octet_length("raw").alias("size"))
    full = stored(spots.groupBy("size", "t", "key").agg(F.count("*").alias("n")).filter("n > 1").select(
        "size", "t", "key", F.ceil(F.col("n") / bucket).cast("int").alias("parts")), "vector-buckets")
    rows = hashed.select("one", F.octet_length("raw").alias("size"), F.posexplode("keys").alias("t", "key"))
    rows = rows.join(small_side(full), ["size", "t", "key"]).withColumn("part", F.pmod(F.xxhash64("one"), F.col("parts")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.select("one", "t", "size", "key", "part", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
    rows = rows.join(hashed, "one")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """All buckets of a shard: links per vector, each counted in the first table that shows it."""
        group = group.sort_values(["t", "key", "p", "q"])
        spot = group[["t", "key", "p", "q"]].to_numpy()
        edges = np.r_[0, np.flatnonzero((spot[1:] != spot[:-1]).any(1)) + 1, len(group)]
        units, keys = _units(group.raw), np.stack(group["keys"])
        names, copies, part = group.one.to_numpy(), group.copies.to_numpy(), group.part.to_numpy()
        count, a, b = np.zeros(len(group), np.int64), [], []
        for first, last in zip(edges[:-1], edges[1:]):
            t, _, p, q = spot[first]
            left, right = (first + np.flatnonzero(part[first:last] == k) for k in (p, q))
            root = np.arange(last - first)
            for k in range(0, len(left), 500):
                own = left[k:k + 500]
                x, y = np.nonzero(units[own] @ units[right].T >= cosine)
                x, y = own[x], right[y]
                if p == q:
                    x, y = x[x < y], y[x < y]
                if not len(x):
                    continue
                fresh = ~(keys[x, :t] == keys[y, :t]).any(1)
                x, y = x[fresh], y[fresh]
                np.add.at(count, x, copies[y])
                np.add.at(count, y, copies[x])
                root = local_components(len(root), np.r_[np.arange(len(root)), x - first], np.r_[root, y - first])
            moved = np.flatnonzero(root != np.arange(len(root)))
            a.append(first + moved)
            b.append(first + root[moved])
        linked, (a, b) = np.flatnonzero(count), map(np.concatenate, (a, b))
        return pd.DataFrame({"one": np.r_[names[linked], names[a]], "links": np.r_[count[linked], np.zeros(len(a), int)],
                             "b": np.r_[names[linked], names[b]]})

    shard = F.pmod(F.xxhash64("t", "key", "p", "q"), F.lit(max(1, sum(
        plans[size].tables * count for size, count in sizes.items()) // SHARD)))
    found = stored(rows.withColumn("shard", shard).groupBy("size", "shard").applyInPandas(
        compare, "one long, links long, b long"), "vector-links")
    groups = connected_components(found.select(F.col("one").alias("a"), "b"))
    counts = found.groupBy("one").agg(F.sum("links").alias("links"))
    named = (unique.join(counts, "one", "left").join(groups, F.col("one") == F.col("node"), "left")
             .select("v", "copies", "links", F.coalesce("component", "one").alias("component_id")))
    return table.join(named, "v", "left").select(
        "vec_id",
        (F.coalesce(F.col("links"), F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
