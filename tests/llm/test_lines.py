"""Repeated lines against a plain pass over all documents in order."""

import random

import pytest

from starloom.llm import line_dedup

BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, keep string, line string"


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def kept_lines(texts, least):
    """For each text its lines and those that stay."""
    first, out = {}, {}
    for doc in sorted(texts):
        lines = (texts[doc] or "").split("\n")
        keys = [lower(line.strip(BLANKS)) for line in lines]
        stay = [len(k) < least or first.setdefault(k, doc) == doc for k in keys]
        out[doc] = lines, [line for line, s in zip(lines, stay) if s]
    return out


def made_up_texts():
    """Texts made up for the test: shared lines in several spellings, one of them in most documents."""
    rng = random.Random(5)
    common = "All rights are reserved"
    shared = ["Ünder the öld bridge", "short", "exactly10!", "éééééééééé", "É" + "é" * 9, common]
    texts = {1: None, 2: "", 3: "\n\n", 4: f"{common}\r\n{common}", 900: "end\n" + "x" * 5000}
    for doc in range(10, 150):
        lines = [f"line of its own {doc} {k}" for k in range(rng.randint(0, 90))] + rng.choices(shared, k=3)
        if rng.random() < 0.8:
            lines.append(rng.choice([common, common.upper(), f"\t {common}  ", common + " "]))
        rng.shuffle(lines)
        texts[doc] = "\n".join(lines)
    return texts


@pytest.mark.parametrize("slices", [1, 4096])
def test_lines_stay_in_the_first_document_only(spark, monkeypatch, slices):
    monkeypatch.setattr(line_dedup, "SLICES", slices)
    texts = made_up_texts()
    docs = spark.createDataFrame([(d, t, "x", "y") for d, t in texts.items()], SCHEMA).repartition(7)
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, 10).collect()}
    assert got.keys() == texts.keys()
    for doc, (lines, stay) in kept_lines(texts, 10).items():
        assert (got[doc].n_lines, got[doc].n_dropped, got[doc].kept) == (len(lines), len(lines) - len(stay), "\n".join(stay))


def test_bitmaps_name_only_documents_that_lose_lines(spark):
    docs = spark.createDataFrame([(1, "a" * 12), (2, "own line here\n" * 70 + "a" * 12), (3, "nothing shared")], "doc_id long, text string")
    (row,) = line_dedup.keep_bitmaps(docs).collect()
    assert (row.doc_id, [(w.word, w.bits) for w in row.keep]) == (2, [(1, ~(1 << 6))])


def test_no_documents(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_plan_runs_without_python(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    plan = line_dedup.drop_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan and "InPandas" not in plan
    # The sorted runs are the range partitions themselves: no further exchange deals them out.
    assert "hashpartitioning(high#" in plan and "rangepartitioning(high#" in plan
    assert not any("hashpartitioning" in line and "slice#" in line for line in plan.splitlines())
