"""How far apart the sources of a language are, and which terms set each one apart.

The terms that every group (a language's source) uses form a sparse matrix, one row for each group.
Comparing all groups multiplies it with its own transpose, done row by row: a group looks up each of
its terms in an index from terms to groups and adds what the two differ by to a dense array with a
place for each peer. No pair of groups is ever written out for a single term. Smoothing gives terms
that a group lacks a share as well, so each array starts from the difference to its peers' share of
an absent term, which is put right where the term is there.

Terms are dealt to shards, so an index never outgrows a task, and only the arrays are added up.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.tables import stored

TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Shares are whole parts of this.
UNIT = 1_000_000_000
#: Occurrences added to each term, so that none has a share of zero.
SMOOTHING = 2
#: Entries of the counts that a task gathers before it passes them on, and of the matrix in one shard.
TALLY, SHARD = 500_000, 1_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: how often each term occurs, and in how many documents.

    Terms are runs of ASCII letters and of characters beyond ASCII, with A-Z in lower case. They are
    counted inside the tasks first; a group and term can have several rows, whose numbers add up.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def emit() -> Iterator[pa.RecordBatch]:
            for (lang, source), (uses, texts) in tallies.items():
                terms = list(uses)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array(uses.values(), pa.int64()),
                     pa.array([texts[t] for t in terms], pa.int64())], ["lang", "source", "term", "n", "docs"])
            tallies.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                uses, texts = tallies[lang, source]
                found = TERM.findall((text or "").encode().lower())
                uses.update(found)
                texts.update(set(found))
            if sum(len(uses) for uses, _ in tallies.values()) > TALLY:
                yield from emit()
        yield from emit()

    arrays.small_batches(docs.sparkSession)
    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, n long, docs long")


def share(n: Column, all_n: Column, terms: Column) -> Column:
    """The share of a term that occurs ``n`` times, in whole parts and exact at any size."""
    parts = F.lit(UNIT).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(20,0)")
    return F.call_function("div", parts, F.greatest(all_n + 2 * terms, F.lit(1)).cast("decimal(20,0)")).cast("long") + 1


def _loss(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def peer_sums(group: np.ndarray, term: np.ndarray, p: np.ndarray, zero: np.ndarray) -> Iterator[np.ndarray]:
    """For each group in turn, an array with a number for each peer.

    Entry ``i`` of the matrix says that ``group[i]`` has ``term[i]`` with a share of ``p[i]``, and
    ``zero`` holds each group's share of a term it lacks. The difference of groups ``a < b`` over all
    terms is ``b``'s number in the array of ``a`` plus ``a``'s number in the array of ``b``.
    """
    by_term = np.argsort(term, kind="stable")
    peers, peer_p = group[by_term], p[by_term]
    n_terms = int(term.max()) + 1 if len(term) else 0
    begin = np.searchsorted(term[by_term], np.arange(n_terms + 1))
    by_group = np.argsort(group, kind="stable")
    own_begin = np.searchsorted(group[by_group], np.arange(len(zero) + 1))
    held = np.diff(own_begin)
    for g in range(len(zero)):
        own = by_group[own_begin[g]:own_begin[g + 1]]
        sums = np.zeros(len(zero), np.int64)
        for value, times in zip(*np.unique(p[own], return_counts=True)):
            sums += times * _loss(value, zero)
        lacking = n_terms - held[g] - held[g + 1:]
        sums[g + 1:] += lacking * _loss(zero[g], zero[g + 1:])

        low, sizes = begin[term[own]], np.diff(begin)[term[own]]
        place = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        mine = np.repeat(p[own], sizes)
        later = peers[place] > g
        place, mine = place[later], mine[later]
        peer, theirs = peers[place], peer_p[place]
        np.add.at(sums, peer, _loss(mine, theirs) - _loss(mine, zero[peer]) - _loss(zero[g], theirs) + _loss(zero[g], zero[peer]))
        yield sums


def _sum_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows without a term name the groups of the language; the others are entries of the matrix."""
    shard = pa.Table.from_batches(batches)
    lang, name = shard["lang"][0].as_py(), shard["term"].to_pandas()
    place, p = shard["place"].to_numpy(), shard["p"].to_numpy()
    peer = name.isna().to_numpy()
    zero = np.zeros(peer.sum(), np.int64)
    zero[place[peer]] = p[peer]
    term = pd.factorize(name[~peer])[0]
    for g, sums in enumerate(peer_sums(place[~peer], term, p[~peer], zero)):
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang]), pa.array([g], pa.int32()), pa.array([sums])], ["lang", "place", "sums"])


def divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source differs from its language.

    A language keeps the terms that ``least_docs`` of its documents or more use. A group's share of a
    kept term is smoothed, so that no share is zero, and two shares ``p`` and ``q`` differ by
    ``(p - q)² / (p + q)``, in whole billionths. Part ``pair`` has a row for each other source of the
    language, with the differences over all kept terms added up. Part ``term`` has the ``top`` terms
    that the source uses more than its language does. Ranks go from the greatest value down, ties by
    ``item`` in byte order. NULL in ``lang``, ``source`` and ``text`` is read as ''. Sources without
    terms are compared too; a language that keeps no term has pairs with a value of 0. Without
    documents there are no rows. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # Dealt by language and term, the counts of groups and those of languages need no second shuffle.
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    word = Window.partitionBy("lang", "term")
    counts = counts.select("lang", "source", "term", "n", F.sum("n").over(word).alias("lang_n"), F.sum("docs").over(word).alias("in_docs"),
                           (F.row_number().over(word.orderBy("source")) == 1).alias("once"))
    kept = stored(counts.filter(F.col("in_docs") >= least_docs).drop("in_docs"), "term-counts")

    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_all"), F.count_if("once").alias("terms"), F.count("*").alias("entries"))
    groups = (docs.select("lang", "source").distinct()
              .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("all")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["all", "lang_all", "terms", "entries"]))
    groups = groups.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    groups = stored(groups.withColumn("zero", share(F.lit(0), F.col("all"), F.col("terms"))), "term-groups")

    entries = kept.join(groups, ["lang", "source"]).withColumns(
        {"p": share(F.col("n"), F.col("all"), F.col("terms")), "q": share(F.col("lang_n"), F.col("lang_all"), F.col("terms"))})
    loss = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = entries.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), loss.alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)

    shards = F.ceil(F.greatest("entries", F.lit(1)) / SHARD)
    matrix = entries.select("lang", F.pmod(F.xxhash64("term"), shards).alias("shard"), "term", "place", "p")
    peers = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), shards - 1)).alias("shard"),
                          F.lit(None).cast("string").alias("term"), "place", F.col("zero").alias("p"))
    sums = matrix.unionByName(peers).groupBy("lang", "shard").applyInArrow(_sum_shard, "lang string, place int, sums array<long>")
    ends = sums.select("lang", "place", F.posexplode("sums").alias("peer", "value")).filter("place != peer")
    totals = ends.groupBy("lang", F.least("place", "peer").alias("a"), F.greatest("place", "peer").alias("b")).agg(F.sum("value").alias("value"))
    both = totals.select("lang", "value", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    names = groups.select("lang", "source", "place")
    pairs = (both.select("lang", "value", "pair.*")
             .join(names.withColumnRenamed("place", "a"), ["lang", "a"])
             .join(names.select("lang", F.col("source").alias("item"), F.col("place").alias("b")), ["lang", "b"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(order)))
    return pairs.unionByName(terms)
