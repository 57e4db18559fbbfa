"""Mix sources to target weights by budgeting tokens down a tree.

The tree's levels are columns, such as domain, language and source. A node's budget is shared among
its children by weight. A child that cannot use its share, because its texts would have to be
repeated too often, leaves the rest to its siblings; only when a whole branch is exhausted does the
shortage pass to the branches beside it. Each leaf then reads its texts in seeded epochs: whole
passes while the budget lasts, and a prefix of the next pass's order for what remains. The text at
which a budget ends is taken or left so that what one leaf misses or has too much is made good by the
next one in the tree, a sibling first.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import stored
from starloom.operators.broadcast import small_side

TOKEN = r"[^\x20\x09-\x0D]+"
#: Documents of a leaf whose order is worked out together.
STRETCH = 10_000


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float],
            total: float, max_epochs: int) -> DataFrame:
    """``(*levels, tokens, budget)`` for the leaves, given their ``tokens``.

    ``weights`` maps a path from the root, such as ``("web", "en")``, to its weight among its
    siblings; a path not listed weighs 1, and 0 leaves a branch out. The budgets add up to
    ``total``, or to all that the weighted leaves can give in ``max_epochs`` passes if that is less.
    """
    spark = leaves.sparkSession
    # What is left out must not count as something a branch could give.
    for path, weight in weights.items():
        if weight <= 0:
            leaves = leaves.filter(F.array(*levels[:len(path)]) != F.array(*map(F.lit, path)))
    listed = spark.createDataFrame([(list(p), float(w)) for p, w in weights.items()] or [([""], 1.0)][:0],
                                   "path array<string>, weight double")
    parent = spark.range(1).select(F.lit(float(total)).alias("given"))
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * max_epochs).cast("double").alias("most"))
        nodes = nodes.join(small_side(listed), F.array(*path) == F.col("path"), "left").drop("path")
        nodes = nodes.withColumn("weight", F.coalesce("weight", F.lit(1.0)))
        nodes = nodes.join(parent, path[:-1]) if depth > 1 else nodes.crossJoin(parent)
        # Children fill up in the order of what they can take for their weight.
        order = Window.partitionBy(*(path[:-1] or [F.lit(0)])).orderBy("fill", path[-1])
        so_far, rest = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
        nodes = nodes.withColumn("fill", F.col("most") / F.col("weight"))
        nodes = nodes.withColumn("before", F.sum("most").over(so_far) - F.col("most"))
        nodes = nodes.withColumn("open", F.sum("weight").over(rest))
        nodes = nodes.withColumn("full", F.col("before") + F.col("fill") * F.col("open") <= F.col("given"))
        level = (F.col("given") - F.col("before")) / F.col("open")
        among = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
        share = F.min(F.when(~F.col("full"), F.struct("fill", path[-1], level.alias("level")))).over(among)["level"]
        parent = nodes.select(*path, F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * share).alias("given"))
    return leaves.join(parent, list(levels)).withColumn("budget", F.round("given").cast("long")).drop("given")


def settle_edges(edges: DataFrame, levels: Sequence[str]) -> DataFrame:
    """The rows of ``edges`` to take, so that all leaves together miss their budgets by half a text at most.

    ``edges`` has a row for each leaf whose budget ends inside a text: the text's ``tokens``, and how
    many of them the budget would cover (``wanted``). The leaves are few and pass through one task in
    tree order, which hands the difference on from leaf to leaf.
    """
    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        owed = 0
        for batch in batches:
            take = []
            for tokens, wanted in zip(batch.tokens.tolist(), batch.wanted.tolist()):
                owed += wanted
                take.append(2 * owed >= tokens)
                owed -= tokens * take[-1]
            yield batch[take]

    return edges.coalesce(1).sortWithinPartitions(*levels).mapInPandas(settle, edges.schema)


def mix(docs: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float],
        total: int | None = None, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Choose texts so that the tokens of each branch follow its weight.

    Returns ``(doc_id, *levels, tokens, epoch)``, a row for each time a text is read. Tokens are
    runs without ASCII white space. ``total`` is the size of the mix in tokens, by default that of
    the input. The last pass over a leaf takes texts in seeded order until its budget ends; a leaf can
    be off by one text, and so can the whole mix, but no more. NULL levels count as ''. Texts without tokens are
    left out, as nothing could weigh them. ``doc_id`` must be unique.
    """
    levels = list(levels)
    slim = docs.select(F.col("doc_id").alias("doc_id"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels),
                       F.coalesce(F.regexp_count("text", F.lit(TOKEN)), F.lit(0)).cast("long").alias("tokens"))
    slim = stored(slim.filter("tokens > 0"), "token-counts")
    leaves = slim.groupBy(*levels).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("texts"))
    leaves = stored(leaves, "leaves")
    if total is None:
        total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = stored(budgets(leaves, levels, weights, total, max_epochs).select(
        *levels, F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("passes"),
        (F.col("budget") % F.col("tokens")).alias("rest"), F.ceil(F.col("texts") / STRETCH).alias("stretches")), "budgets")
    slim = slim.join(small_side(plan), levels)
    whole = slim.filter("passes > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))

    turn = F.xxhash64(F.lit(seed), F.col("passes"), F.col("doc_id"))
    last = slim.filter("rest > 0").withColumn("turn", F.shiftrightunsigned(turn, 11))
    last = last.withColumn("stretch", F.floor(F.col("turn") / F.lit(float(2**53)) * F.col("stretches")))
    spot = [*levels, "stretch"]
    sums = last.groupBy(*spot).agg(F.sum("tokens").alias("here"))
    running = Window.partitionBy(*levels).orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    sums = sums.withColumn("before", F.sum("here").over(running) - F.col("here"))
    last = last.join(sums, spot).filter("before < rest")
    inside = last.filter("before + here <= rest")
    inner = Window.partitionBy(*spot).orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cut = last.filter("before + here > rest").withColumn("upto", F.sum("tokens").over(inner) + F.col("before"))
    picked = ["doc_id", *levels, "tokens", F.col("passes").alias("epoch")]
    edges = cut.filter("upto > rest and upto - tokens <= rest").select(*picked, (F.col("rest") - F.col("upto") + F.col("tokens")).alias("wanted"))
    edges = settle_edges(stored(edges, "budget-edges"), levels).drop("wanted")
    return (whole.select("doc_id", *levels, "tokens", "epoch").unionByName(inside.select(picked))
            .unionByName(cut.filter("upto <= rest").select(picked)).unionByName(edges))
