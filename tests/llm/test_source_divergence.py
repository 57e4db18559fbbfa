"""The divergence of sources against sums over every term, in whole numbers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import source_divergence

SCHEMA = "text string, lang string, source string, place int, p string"


def loss(p, q):
    return (p - q) ** 2 // (p + q)


def expected(rows, least_docs, top):
    """All result rows, worked out term by term."""
    uses, whole, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        sources[lang].add(source)
        uses[lang, source].update(terms)
        whole[lang].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        p, q = {s: shares(uses[lang, s]) for s in names}, shares(whole[lang])
        for s in names:
            pairs = [(-sum(loss(p[s][t], p[o][t]) for t in kept), o.encode()) for o in names if o != s]
            terms = [(-loss(p[s][t], q[t]), t.encode()) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def made_up_rows():
    """Texts made up for the test: one source with most of them, gaps, ties and a source without terms."""
    rng = random.Random(8)
    vocabulary = ["the", "The", "ÉTÉ", "été", "日本", "zeta", "don", "t"] + [f"w{c}{d}" for c in "abcdefgh" for d in "xyz"]
    rows = [(None, "en", "silent"), ("", None, None), ("12 34", "en", "digits"), ("lone words only", "fr", "one"), ("x", "fr", "two")]
    for _ in range(400):
        lang = rng.choice(["en", "en", "de"])
        source = rng.choice(["hot", "hot", "hot", "a", "b", "é", None])
        rows.append((" ".join(rng.choices(vocabulary[:rng.randint(2, len(vocabulary))], k=rng.randint(0, 40))) + "don't", lang, source))
    return rows


@pytest.mark.parametrize("shard", [1_000_000, 40])
def test_every_pair_and_term(spark, monkeypatch, shard):
    monkeypatch.setattr(source_divergence, "SHARD", shard)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 7, "extra") for r in rows], SCHEMA).repartition(6)
    got = [tuple(r) for r in source_divergence.divergence(docs, 10, 5).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(rows, 10, 5)


def test_no_documents(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_are_exact_for_large_counts(spark):
    n, total, terms = 300_000_000_001, 77_000_000_000_003, 1_000_000
    row = spark.range(1).selectExpr(f"{n} n", f"{total} total", f"{terms} terms")
    assert row.select(source_divergence.share(*(row[c] for c in row.columns))).first()[0] == 1 + 10**9 * (n + 2) // (total + 2 * terms)


def test_sums_without_any_entry():
    none = np.zeros(0, np.int64)
    assert [s.tolist() for s in source_divergence.peer_sums(none, none, none, np.array([5, 9]))] == [[0, 0], [0, 0]]
