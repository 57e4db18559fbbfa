"""Ready-to-run jobs over a folder of tables, one for each operator of this package.

Each takes ``(spark, tables_dir)`` and returns one row per record of its whole input table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.llm import (decontamination, embedding_dedup, html_text, labelled, line_dedup, mixing, quality,
                          simhash_dedup, source_divergence, substring_dedup, suffix_dedup, toxicity, url_filter)
from starloom.sources.tables import read_table

QUALITY_FOLDS, QUALITY_HELD = 3, 1
TOXICITY_FOLDS, TOXICITY_HELD = 5, 0
#: Host, path and verdict of each URL rule.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Sources are grouped into domains of this many, by the number in their name.
SOURCES_PER_DOMAIN = 5
MIX_LEVELS = ("domain", "lang", "source")
#: The first domain is wanted four times as much as most, the second twice; English twice in both.
MIX_WEIGHTS = {("domain0",): 4.0, ("domain1",): 2.0, ("domain0", "en"): 2.0, ("domain1", "en"): 2.0}


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings point the same way (cosine of 0.9 or more), and which one of each group to keep."""
    return embedding_dedup.linked_embeddings(read_table(session.prepare(spark), tables_dir, "embeddings"), 0.9)


def source_domain(source: Column) -> Column:
    """``domain0``, ``domain1``, ... by the number in a source's name; ``other`` without one."""
    number = F.regexp_extract(source, r"(\d+)", 1).try_cast("long")
    return F.coalesce(F.concat(F.lit("domain"), F.floor(number / SOURCES_PER_DOMAIN).cast("string")), F.lit("other"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents to train on, and how often, for token shares to follow the target weights."""
    docs = read_table(session.prepare(spark), tables_dir, "documents")
    return mixing.mix(docs.withColumn("domain", source_domain(F.col("source"))), MIX_LEVELS, MIX_WEIGHTS)


def _judged(scores: DataFrame, folds: int, held: int) -> DataFrame:
    return scores.select("doc_id", (labelled.fold("doc_id", folds) == held).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document is, learned from the labels outside the held-out fold."""
    docs, labels = (read_table(session.prepare(spark), tables_dir, t) for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.filter(labelled.fold("doc_id", QUALITY_FOLDS) != QUALITY_HELD))
    return _judged(quality.quality_scores(docs, model), QUALITY_FOLDS, QUALITY_HELD)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labels outside the held-out fold."""
    docs = read_table(session.prepare(spark), tables_dir, "documents")
    return _judged(toxicity.toxicity_scores(docs, toxicity_model(spark, docs, tables_dir)), TOXICITY_FOLDS, TOXICITY_HELD)


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, tables_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(labelled.fold("doc_id", TOXICITY_FOLDS) != TOXICITY_HELD))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in those of which items."""
    docs, items = (read_table(session.prepare(spark), tables_dir, t) for t in ("documents", "benchmark"))
    return decontamination.contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without menus, notices, adverts, forms and comments."""
    pages = read_table(session.prepare(spark), tables_dir, "pages")
    texts = html_text.main_text(pages, html_text.fit_labeller())
    return pages.select("page_id", "url").join(texts, "page_id").select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    docs = read_table(session.prepare(spark), tables_dir, "documents")
    return simhash_dedup.near_duplicate_groups(docs, 4, 4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    docs = read_table(session.prepare(spark), tables_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_bytes(docs, 400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its spelling."""
    rules = session.prepare(spark).createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 35-word passages that occur more than once."""
    docs = read_table(session.prepare(spark), tables_dir, "documents")
    return substring_dedup.remove_repeated_passages(docs, 35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that a document before it already has."""
    docs = read_table(session.prepare(spark), tables_dir, "documents")
    return line_dedup.drop_repeated_lines(docs, 10).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source is from the others of its language, and the terms that set it apart."""
    return source_divergence.divergence(read_table(session.prepare(spark), tables_dir, "documents"), 10, 10)
