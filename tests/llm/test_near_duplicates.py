"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from starloom.llm import embedding_dedup, simhash_dedup
from starloom.llm.components import connected_components, local_components


def groups(ids, linked):
    a, b = np.nonzero(linked)
    return np.array(ids)[local_components(len(ids), a, b)].tolist()


def test_fingerprint_by_definition():
    for text in ("One two  three\tFOUR five É one two three four", "only Three words", "x", " \n", ""):
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > len(hashes))
        assert simhash_dedup.fingerprint(text.encode()) == want


@pytest.mark.parametrize("leaf, crowd", [(2_000, 200_000), (10, 200_000), (2_000, 40), (10, 15)])
def test_simhash_groups(spark, leaf, crowd):
    rng = random.Random(1)
    base = [[str(rng.randrange(900)) for _ in range(rng.randint(3, 150))] for _ in range(40)]
    texts = [None, "", "  "]
    for _ in range(300):
        words = list(rng.choice(base))
        if rng.random() < 0.6:
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = simhash_dedup.near_duplicate_groups(docs, leaf=leaf, crowd=crowd).orderBy("doc_id").collect()
    prints = np.array([simhash_dedup.fingerprint((t or "").encode()) for t in texts], np.uint64)
    assert [r.fingerprint for r in rows] == prints.view(np.int64).tolist()
    assert [r.component_id for r in rows] == groups(range(len(texts)), np.bitwise_count(prints[:, None] ^ prints) <= 4)


def test_links_among_many_close_fingerprints():
    """Points a few bits round made-up centres, of which some only visit."""
    rng = np.random.default_rng(4)
    points = rng.integers(0, 2**63, 60, np.uint64).repeat(20)
    for _ in range(3):
        points ^= np.uint64(1) << rng.integers(0, 64, len(points), np.uint64)
    home = rng.random(len(points)) < 0.7
    linked = (np.bitwise_count(points[:, None] ^ points) <= 4) & (home[:, None] | home)
    assert simhash_dedup.close_links(points, home, 4).tolist() == groups(range(len(points)), linked)


def test_points_of_one_leaf_are_dealt_evenly():
    """They share the low bits that their tree looks at, or the high ones."""
    for shift in (0, 21, 42):
        points = np.arange(16_000, dtype=np.uint64) << np.uint64(shift)
        assert np.bincount(simhash_dedup.deal(points, 8), minlength=8).max() < 2_400


@pytest.mark.parametrize("bucket", [4_000, 20])
def test_embedding_links(spark, bucket):
    """Made-up vectors: clusters, equal ones, opposite ones, other lengths and unusable ones."""
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    vectors = [(centres[k % 30] * (1 + k % 3) + 0.12 * rng.standard_normal(16)).tolist() for k in range(240)]
    vectors += [vectors[0]] * 25 + [[-x for x in vectors[1]]]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + bad)), "vec_id long, embedding array<double>")
    rows = embedding_dedup.linked_embeddings(table, 0.9, bucket).orderBy("vec_id").collect()
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    want = linked.sum(1)
    assert len(rows) == len(vectors) + len(bad)
    assert sum(r.n_links for r in rows) >= 0.97 * want.sum()
    assert all(r.n_links <= n for r, n in zip(rows, want))
    assert [r.component_id for r in rows[:len(vectors)]] == groups(range(len(vectors)), linked)
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in rows[len(vectors):])


def test_embeddings_of_many_sizes(spark):
    vectors = [[1.0] * (1 + k % 120) for k in range(240)]
    rows = embedding_dedup.linked_embeddings(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in rows} == {(k, 1, k % 120) for k in range(240)}
    assert embedding_dedup.linked_embeddings(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_components_of_long_chains(spark):
    chain = [(k, k + 1) for k in range(100, 160)] + [(7, 100), (3, 2), (2, 2), (900, 3), (50, 51), (51, 50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {k: 7 for k in [7, *range(100, 161)]} | {2: 2, 3: 2, 900: 2, 50: 50, 51: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
