"""Find benchmark passages inside documents with a prefix-filtered join.

Every run of ``length`` words of a benchmark item is a window; a shorter item is one window. A
window can only occur where all of its words occur, so it is enough to look where its rarest word
stands: words are ranked by how often the corpus uses them, and only the first of that order joins.
The word's place in the window fixes where a match would start; starts outside the document are
discarded, and the words from there on are compared one by one. No document is moved between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import stored
from starloom.operators.broadcast import small_side

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A word in any case: ASCII letters and digits and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Windows compared in one pass over the corpus; more take further passes.
WINDOWS_PER_PASS = 500_000


def words(text: Column) -> Column:
    """The words of a text, in their own case."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """``(window, words, items)``: each different window with the ids of the items that hold it."""
    split = items.select(F.col("item_id").cast("string").alias("item"), words(F.translate("text", UPPER, LOWER)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (length - 1), F.lit(1)))
    runs = split.filter(F.size("w") > 0).select("item", "w", F.explode(starts).alias("at"))
    return (runs.select("item", F.slice("w", F.col("at"), length).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items"))
            .select(F.xxhash64("words").alias("window"), "words", "items"))


def benchmark_hits(docs: DataFrame, items: DataFrame, length: int = 13) -> DataFrame:
    """``(doc_id, low, high, items)``: word ranges of ``docs`` that equal a window, and its items.

    A-Z are lower-cased on both sides. NULL texts have no words. Repeated items and windows are
    joined once; the windows of an item without an id are found, with no id to name.
    """
    windows = stored(item_windows(items, length), "benchmark-windows")
    each = docs.select("doc_id", words(F.col("text")).alias("w"))
    vocabulary = windows.select(F.explode("words").alias("word")).select(F.lower("word").alias("key")).distinct()
    # The outer forms keep Spark from splitting every text a second time to drop those without words.
    use = (each.select(F.explode_outer("w").alias("word")).select(F.lower("word").alias("key"))
           .join(small_side(stored(vocabulary, "benchmark-words")), "key", "left_semi")
           .groupBy("key").agg(F.count("*").alias("uses")))
    spots = windows.select("*", F.posexplode("words").alias("offset", "word")).withColumn("key", F.lower("word"))
    rare = spots.join(use, "key").groupBy("window", "words", "items").agg(
        F.min(F.struct("uses", "key", "offset")).alias("first"), F.count("*").alias("known"))
    # A window with a word that the corpus never uses cannot occur.
    rare = stored(rare.filter(F.col("known") == F.size("words")).select(
        "first.key", "first.offset", F.size("words").alias("size"), F.array_join("words", " ").alias("line"), "items"), "rare-words")
    passes = -(-rare.count() // WINDOWS_PER_PASS)

    spread = each.select("doc_id", "w", F.posexplode_outer("w").alias("place", "word")).withColumn("key", F.lower("word"))
    start = F.col("place") - F.col("offset")
    inside = (start >= 0) & (start + F.col("size") <= F.size("w"))
    same = F.translate(F.array_join(F.slice("w", F.greatest(start, F.lit(0)) + 1, F.col("size")), " "), UPPER, LOWER) == F.col("line")
    found = None
    for turn in range(max(1, passes)):
        part = rare.filter(F.pmod(F.xxhash64("line"), F.lit(max(1, passes))) == turn).withColumnRenamed("key", "rare")
        hits = spread.join(F.broadcast(part), (F.col("key") == F.col("rare")) & inside & same).select(
            "doc_id", start.alias("low"), (start + F.col("size")).alias("high"), "items")
        found = hits if found is None else found.unionByName(hits)
    return found


def contamination(docs: DataFrame, items: DataFrame, length: int = 13, share: float = 0.05) -> DataFrame:
    """How much of each document stands in ``items``.

    Returns ``(doc_id, n_words, n_hit, items, contaminated)``: the document's words, those inside
    any occurrence of a window, the sorted ids of the items found, and whether hit words make up
    at least ``share`` of all. A document without words is clean. ``doc_id`` must be unique.
    """
    docs = docs.select("doc_id", "text")
    hits = stored(benchmark_hits(docs, items, length), "benchmark-hits")
    before = Window.partitionBy("doc_id").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.groupBy("doc_id", "low").agg(F.max("high").alias("high"))
    fresh = F.greatest(F.lit(0), F.col("high") - F.greatest("low", F.coalesce(F.max("high").over(before), F.lit(0))))
    covered = spans.select("doc_id", fresh.alias("n")).groupBy("doc_id").agg(F.sum("n").alias("n_hit"))
    named = hits.select("doc_id", F.explode("items").alias("item")).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item")).alias("items"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (docs.select("doc_id", n_words.alias("n_words"))
            .join(covered.join(named, "doc_id", "left"), "doc_id", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(share).cast("decimal(9,6)"))).alias("contaminated")))
