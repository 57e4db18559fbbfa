"""Budgets, epochs, benchmark passages and the pipeline as a whole."""

import os
import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import decontamination, mixing


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", "z", 0)], "d string, s string, tokens long")
    got = {(r.d, r.s): r.budget for r in mixing.budgets(leaves, ["d", "s"], {("a",): 3.0, ("b", "z"): 0.0}, 400, 2).collect()}
    assert got == {("a", "x"): 20, ("a", "y"): 280, ("b", "x"): 100}
    got = {(r.d, r.s): r.budget for r in mixing.budgets(leaves, ["d", "s"], {("a",): 3.0}, 3000, 2).collect()}
    assert got == {("a", "x"): 20, ("a", "y"): 2000, ("b", "x"): 980, ("b", "z"): 0}


def test_branches_left_out_give_nothing(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("c", "x", 1000)], "d string, s string, tokens long")
    got = {(r.d, r.s): r.budget for r in mixing.budgets(leaves, ["d", "s"], {("a", "y"): 0.0, ("c",): 0.0}, 500, 2).collect()}
    assert got == {("a", "x"): 20, ("b", "x"): 480}


def test_epochs_and_prefix(spark):
    docs = spark.createDataFrame([(k, "w " * (k % 5 + 1), "s" if k % 3 else None) for k in range(300)] + [(900, None, "s"), (901, "", "t")],
                                 "doc_id long, text string, s string")
    rows = mixing.mix(docs, ["s"], {("",): 3.0}, total=1200).collect()
    tokens = {k: sum(r.tokens for r in rows if r.s == k) for k in ("", "s")}
    # A leaf is off by a text of at most five words, and all leaves together by half of one.
    assert abs(tokens[""] - 900) <= 5 and abs(tokens["s"] - 300) <= 5 and abs(sum(tokens.values()) - 1200) <= 2.5
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)
    assert rows and not {900, 901} & {r.doc_id for r in rows}
    assert mixing.mix(docs.limit(0), ["s"], {}).count() == 0


def test_what_one_leaf_cannot_use_goes_to_the_next(spark):
    """One long text in each leaf, with a budget that covers less than half of it."""
    docs = spark.createDataFrame([(k, "w " * (90 + k), f"d{k // 4}", f"s{k}") for k in range(20)], "doc_id long, text string, d string, s string")
    rows = mixing.mix(docs, ["d", "s"], {}, total=700).collect()
    assert abs(sum(r.tokens for r in rows) - 700) <= 55
    assert len({r.d for r in rows}) >= 4


def test_contamination_by_definition(spark):
    items = ["A b c d e f g h i j k l m n", "short one", "x x x", None, "", "É é! A1"]
    texts = ["z a B c d e f g h i j k l m z", "Short, ONE short one", "x x x x x y", None, "", "é é a1 É é a1 É é", "one short " * 30]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame([(k % 5, t) for k, t in enumerate(items)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(docs, table).collect()}
    for k, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, line in enumerate(items):
            w = words(line)
            for run in [w[i:i + 13] for i in range(max(1, len(w) - 12))] if w else []:
                for i in range(len(own) - len(run) + 1):
                    if own[i:i + len(run)] == run:
                        hit |= set(range(i, i + len(run)))
                        found.add(str(item % 5))
        assert (got[k].n_words, got[k].n_hit, got[k]["items"]) == (len(own), len(hit), sorted(found))
        assert got[k].contaminated == (bool(hit) and 20 * len(hit) >= len(own))


def test_pipeline(spark):
    """Documents made up for the test join the table: copies, benchmark passages, shared passages of short words, clean ones."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("kept", F.lit("a column of the same name"))
    rng = random.Random(9)
    some = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 6))) for _ in range(n))
    clean = {-k: some(120) for k in range(1, 21)}
    copies = {-k: clean[-1 - k % 3] for k in range(100, 110)}
    passages = [some(n) for n in (51, 60, 95)]
    carriers = {-k: f"{some(40)}\n{passages[k % 3]}\n\n{some(40)}" for k in range(200, 212)}
    items = spark.read.parquet(f"{tables}/benchmark.parquet").filter("length(text) > 200").orderBy("item_id").limit(5).collect()
    leaked = {-300 - k: f"{some(30)} {r.text} {some(30)}" for k, r in enumerate(items)}
    planted = [(k, t) for group in (clean, copies, carriers, leaked) for k, t in group.items()]
    docs = docs.unionByName(spark.createDataFrame(planted, "doc_id long, text string"), allowMissingColumns=True)

    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, tables), name)
        assert docs.dtypes == before.dtypes
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        after[name] = {r.doc_id: r.text for r in docs.filter("doc_id < 0").select("doc_id", "text").collect()}
    assert after["toxicity"] == dict(planted)
    assert after["near_duplicates"].keys() == dict(planted).keys() - (clean.keys() & {-1, -2, -3}) - copies.keys() | {-109, -108, -107}
    for doc, text in carriers.items():
        assert after["repeated_text"][doc] == text.replace(passages[-doc % 3] + "\n\n", "")
    assert all(after["decontamination"][doc] == text for doc, text in clean.items() if doc < -3)
    # A benchmark passage that many documents share has gone with the repeated text before.
    whole = {doc for doc, text in leaked.items() if after["repeated_text"][doc] == text}
    assert whole and not after["decontamination"].keys() & whole
    assert set(corpus_pipeline.mix_sources(spark, docs, tables).columns) == {*docs.columns, "epoch"}
