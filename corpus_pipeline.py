"""From raw documents to a training mix: drop toxic texts, near-duplicates, repeated passages and
benchmark contamination, then mix the sources to their target weights.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the one before it kept.
``docs`` needs a unique ``doc_id``; other columns may be NULL, and further columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.llm import decontamination, jobs, mixing, simhash_dedup, suffix_dedup, toxicity
from starloom.llm.tables import stored
from starloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half. It learns from the raw documents
    that are labelled, so it is the same whatever ``docs`` holds."""
    session.prepare(spark)
    model = jobs.toxicity_model(spark, read_table(spark, tables_dir, "documents"), tables_dir)
    toxic = toxicity.toxicity_scores(docs, model).filter("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group with similar fingerprints."""
    session.prepare(spark)
    kept = simhash_dedup.near_duplicate_groups(docs, 4, 4).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages of 50 words or more that occur more than once among them.

    What is left keeps its white space. A NULL text stays NULL; ``n_chars`` follows a text that changes.
    """
    session.prepare(spark)
    cut = suffix_dedup.cut_repeated_passages(docs.withColumn("__whole", F.octet_length("text")), 50)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        same = F.octet_length("text").eqNullSafe(F.col("__whole"))
        cut = cut.withColumn("n_chars", F.when(same, F.col("n_chars")).otherwise(length))
    return cut.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of whose words less than a twentieth stands in benchmark passages."""
    session.prepare(spark)
    found = decontamination.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.filter("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A row for each time a document is read in the mix, with its ``epoch``."""
    session.prepare(spark)
    named = docs.withColumn("domain", jobs.source_domain(F.col("source")))
    picked = mixing.mix(named, jobs.MIX_LEVELS, jobs.MIX_WEIGHTS).select("doc_id", "epoch")
    return docs.drop("epoch").join(picked, "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", drop_repeated_text),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
