"""Held-out accuracy and edge cases of the trained models."""

import os
import random

import numpy as np
import pytest

from starloom.llm import html_text, jobs, quality, toxicity, url_filter
from starloom.llm.boosting import isotonic
from starloom.llm.html_blocks import Block, blocks
from starloom.llm.html_layouts import MAIN, made_up_page


@pytest.mark.parametrize("job, label, least", [(jobs.document_quality, "quality", 0.98), (jobs.document_toxicity, "toxic", 0.97)])
def test_held_out_accuracy(spark, job, label, least):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = job(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(f"{label} is not null")
    rows = scores.filter("held_out").join(labels, "doc_id").select("predicted", label, "score").collect()
    assert np.mean([r.predicted == r[label] for r in rows]) >= least
    assert all(0 <= r.score <= 1 for r in rows)
    # Few texts are toxic, so accuracy alone would pass a model that finds none of them.
    found = [(r.predicted, r[label]) for r in rows]
    assert found.count((1, 1)) >= 0.9 * sum(r[label] for r in rows)
    assert found.count((1, 1)) >= 0.95 * sum(r.predicted for r in rows)


def test_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a few words")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.quality_scores(docs, quality.fit_quality(docs, none)).count() == 3
    assert [r.score for r in toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, none)).collect()] == [0, 0, 0]


def test_isotonic_is_monotone():
    x, y = isotonic(np.array([3.0, 1, 2, 2, 5]), np.array([1.0, 0, 1, 0, 0]))
    assert (np.diff(x) > 0).all() and (np.diff(y) >= 0).all()


def test_blocks_of_odd_html():
    page = "<p>a<b>b</b> &amp;\n c<br>d<script>var x='</p>';</script><!-- <p>no</p> --><ul><li>e<li>f</ul><a href='>'>g</a> h <p"
    assert [b.text for b in blocks(page)] == ["ab & c", "d", "e", "f", "g h"]
    assert blocks("") == [] and blocks("plain")[0].text == "plain"


def test_self_closed_icon_before_the_article():
    page = "<header><svg class='icon' />Site</header><p>one <SVG/>two</p><svg><title>no</title><path d='M0 0'/></svg><p>three</p>"
    assert [b.text for b in blocks(page)] == ["Site", "one two", "three"]
    assert blocks(page)[-1].path == ("<p>",)


def test_labeller_on_unseen_layouts():
    model, rng, right = html_text.fit_labeller(1_500), random.Random(99), []
    for _ in range(150):
        page = blocks(made_up_page(rng))
        plain = [Block(b.text.replace(MAIN, ""), b.path, b.linked) for b in page]
        right += list((model.predict([html_text.block_vectors(plain)])[0] >= 0.5) == [MAIN in b.text for b in page])
    assert np.mean(right) > 0.98


def test_url_rules_and_spelling(spark):
    """Made-up URLs, a few of them on hosts that carry an unwanted word."""
    urls = [None, "", "no scheme", "HTTP://A.Example.COM/en/1?x=/fr/", "http://www.example.com/en/", "x://badexample.com", "https://a.net/es/?q",
            "https://a.net#/es/"]
    urls += [f"https://{'win-casino-77' if k % 4 == 0 else 'news'}.example.org/{k}" for k in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(list(jobs.URL_RULES), "host string, path string, verdict string")
    rows = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows[:8]] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.com", "/en/1", "example.com/en/"),
        ("www.example.com", "/en/", "www.example.com/en/"), ("badexample.com", "", None), ("a.net", "/es/", "net/es/"), ("a.net", "", None)]
    assert [r.verdict for r in rows[:5]] == ["allow", "allow", "allow", "block", "allow"]
    assert all(r.verdict == ("block" if "casino" in r.host else "allow") for r in rows[8:])
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_url_suffixes_all_count(spark):
    """Made-up hosts: only the suffix tells the blocked from the allowed ones, and 150 rarer suffixes have a higher rate."""
    hosts = ["poker.xaa"] * 30 + ["joker.yaa"] * 30 + ["morning-paper.xaa", "morning-paper.yaa"] * 70
    hosts += [f"morning-paper.{chr(97 + k // 26)}{chr(97 + k % 26)}z" for k in range(150)]
    pages = spark.createDataFrame([(k, f"https://{host}/{k:03}") for k, host in enumerate(hosts)], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == len(hosts)
    assert {(r.host, r.verdict) for r in rows if r.host < "m" or r.host > "n"} == {("poker.xaa", "block"), ("joker.yaa", "allow")}


def test_url_verdicts_learned_from_labelled_urls(spark):
    """Made-up URLs: deep paths with parameters are blocked, and no host holds an unwanted word."""
    rng = np.random.default_rng(3)
    def url(bad):
        host = f"https://{rng.choice(['paper', 'garden', 'music'])}{rng.integers(100)}.example.org/"
        return host + ("a/b/c/d?x=1&y=2&z=%d" if bad else "story-%d") % rng.integers(10_000)
    known = [(url(k % 2), bool(k % 2)) for k in range(400)] + [(None, True), (url(1), None)]
    labelled = spark.createDataFrame(known, "url string, blocked boolean")
    pages = spark.createDataFrame([(k, url(k % 3 == 0)) for k in range(90)], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules, labelled=labelled).collect()}
    assert verdicts == {k: "allow" if k % 3 else "block" for k in range(90)}
    assert {r.verdict for r in url_filter.judge_urls(pages, rules).collect()} == {"allow"}
