"""Repeated bytes and passages against a count of every window."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from starloom.llm import repeats, substring_dedup, suffix_dedup


def covered(sequences, length):
    """For each sequence, which places lie in a window that starts twice or more."""
    count = Counter(s[i:i + length] for s in sequences for i in range(len(s) - length + 1))
    out = []
    for s in sequences:
        gone = bytearray(len(s))
        for i in range(len(s) - length + 1):
            if count[s[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append(gone)
    return out


def corpus():
    """Made-up texts with copies, shared passages, runs of one word, odd white space and gaps."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 4)))
    shared = [" ".join(word() for _ in range(30)) for _ in range(4)]
    texts = [None, "", " \n\t ", "one", "x " * 90, "x " * 45 + "y", "é" * 70]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 25))), rng.choice(shared), " ".join(word() for _ in range(rng.randint(0, 25)))]
        texts.append(rng.choice((" ", "\n", " \x0b ")).join(parts))
    return texts + texts[10:20] + texts[10:12]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "extra") for k, text in enumerate(corpus())]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)


@pytest.mark.parametrize("limit", [5_000, 3])
def test_passages(docs, monkeypatch, limit):
    whole = repeats.repeated_spans
    monkeypatch.setattr(repeats, "repeated_spans", lambda *a, **k: whole(*a, **k, shared_limit=limit))
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs, 12).collect()}
    words = [tuple((t or "").split()) for t in corpus()]
    assert len(got) == len(words)
    for k, (own, gone) in enumerate(zip(words, covered(words, 12))):
        assert got[k].kept == " ".join(w for w, g in zip(own, gone) if not g)
        assert (got[k].n_words, got[k].n_removed) == (len(own), sum(gone))


@pytest.mark.parametrize("limit", [5_000, 3])
def test_bytes(docs, monkeypatch, limit):
    whole = repeats.repeated_spans
    monkeypatch.setattr(repeats, "repeated_spans", lambda *a, **k: whole(*a, **k, shared_limit=limit))
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_bytes(docs, 50).collect()}
    texts = [(t or "").encode() for t in corpus()]
    for k, (own, gone) in enumerate(zip(texts, covered(texts, 50))):
        assert bytes(got[k].kept) == bytes(b for b, g in zip(own, gone) if not g)
        assert got[k].n_spans == sum(g and not before for g, before in zip(gone, b"\0" + gone))
        assert (got[k].n_bytes, got[k].n_removed) == (len(own), sum(gone))


@pytest.mark.parametrize("limit", [5_000, 3])
def test_cut_passages_leave_the_other_white_space(docs, monkeypatch, limit):
    whole = repeats.repeated_spans
    monkeypatch.setattr(repeats, "repeated_spans", lambda *a, **k: whole(*a, **k, shared_limit=limit))
    rows = suffix_dedup.cut_repeated_passages(docs, 12).collect()
    got = {r.doc_id: r for r in rows}
    texts = corpus()
    assert len(rows) == len(texts) and {r.kept for r in rows} == {"extra"}
    words = [re.findall(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", t or "") for t in texts]
    for k, (own, gone) in enumerate(zip(words, covered([tuple(w.split()[0] for w in o) for o in words], 12))):
        start = re.match(r"[\x20\x09-\x0D]*", texts[k] or "")[0]
        want = start + "".join(w for w, g in zip(own, gone) if not g)
        assert got[k].text == (want if texts[k] is not None else None)


def test_text_keeps_whole_characters(spark):
    """Made-up texts: the shared bytes begin and end inside characters, and one text holds a replacement character of its own."""
    shared = "abcdefghij" * 3
    texts = ["\ufffdone é" + shared + "€ two", "other ũ" + shared + "₭ three", None, "é\ufffd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = suffix_dedup.remove_repeated_bytes(docs, 20, as_text=True).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == ["\ufffdone  two", "other  three", "", "é\ufffd"]


def test_tasks_do_not_grow_with_the_texts_that_share_a_passage(spark, monkeypatch):
    """Made-up texts: one passage in 600 different surroundings. No group of pieces may hold a row for each text."""
    def held(apply):
        def bounded(self, work, schema):
            def one(group):
                assert len(group) <= 200
                return work(group)

            def two(group, other):
                assert max(len(group), len(other)) <= 200
                return work(group, other)

            return apply(self, two if work.__code__.co_argcount == 2 else one, schema)
        return bounded

    for kind in (GroupedData, PandasCogroupedOps):
        monkeypatch.setattr(kind, "applyInPandas", held(kind.applyInPandas))
    rng = random.Random(4)
    some = lambda n: "".join(rng.choices("abcdefgh", k=n))
    shared = some(60)
    texts = [some(40) + shared + some(40) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    windows = repeats.Windows(50, 32, suffix_dedup._bytes)
    search = lambda pieces: suffix_dedup.corpus_order_matches(pieces, 50)
    spans = repeats.repeated_spans(docs, windows, search, shared_limit=50).collect()
    gone = [bytearray(len(t)) for t in texts]
    for doc, low, high in spans:
        gone[doc][low:high] = b"\1" * (high - low)
    assert gone == covered(texts, 50)


def test_empty_table(spark, docs):
    assert suffix_dedup.remove_repeated_bytes(docs.limit(0), 50).count() == 0
    assert substring_dedup.remove_repeated_passages(docs.limit(0), 12).count() == 0


@pytest.mark.parametrize("search", [substring_dedup.automaton_matches, suffix_dedup.corpus_order_matches])
def test_search_in_a_shard(search):
    """Pieces of one shard are all different, and none holds a window twice."""
    rng = np.random.default_rng(5)
    made = {rng.integers(0, 2, rng.integers(5, 60)).astype(np.uint8).tobytes() for _ in range(300)}
    for length in (7, 9, 17):
        windows = {p: [p[i:i + length] for i in range(len(p) - length + 1)] for p in made}
        windows = {p: w for p, w in windows.items() if len(set(w)) == len(w)}
        count = Counter(x for w in windows.values() for x in w)
        found = search([np.frombuffer(p, np.uint8) for p in windows], length)
        for w, hit in zip(windows.values(), found):
            assert hit.tolist() == [count[x] > 1 for x in w]


def test_search_among_word_numbers():
    """As above, with pieces made of 64-bit numbers."""
    rng = np.random.default_rng(6)
    numbers = rng.integers(0, 2**63, 40).astype(np.uint64)
    passages = [rng.choice(numbers, 30) for _ in range(20)]
    pieces = [np.concatenate([rng.choice(numbers, 9), passages[k % 20], rng.choice(numbers, 5)]) for k in range(60)]
    windows = [[tuple(p[i:i + 12]) for i in range(len(p) - 11)] for p in pieces]
    count = Counter(x for w in windows for x in set(w))
    for w, hit in zip(windows, suffix_dedup.corpus_order_matches(pieces, 12)):
        assert hit.tolist() == [count[x] > 1 for x in w]
