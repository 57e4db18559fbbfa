"""The trie of all conversations: which beginnings they share, and what sharing them would save.

Conversations are put in order by their turns and cut into shards, so that those below one node stand
side by side and only the nodes at a shard's two edges can reach into another. A shard is walked in
blocks. Each block has an index from (position, turn) to a bitset of conversations. The walk goes
depth first: a node's bitset, cut with those of the turns that follow, gives its children, and the
number of set bits its members. Nodes at the edge of a block bear a key, by which their parts are
added up afterwards.

Equal conversations are one row with a number, so a conversation that fills a third of the table is
as light as any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import stored
from starloom.operators.broadcast import small_side

#: A block has at most so many turns, or one conversation.
BLOCK_TURNS = 50_000
NODE = ("key binary, parent_key binary, conv_id long, parent_conv_id long, depth int, n_convs long, n_children long, "
        "n_leaves long, saved_bytes long, ends_with long")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, sizes)``: two hashes for each turn, in order, and the UTF-8 bytes of its text.

    Turns are ordered by ``turn``, NULL first, ties by their hashes. A NULL role or text counts as ''.
    ``conversations`` names further ids, which have no turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    marks = turns.select("conv_id", F.struct(
        "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).alias("size")).alias("t"))
    if conversations is not None:
        marks = marks.unionByName(conversations.select("conv_id", F.lit(None).cast(marks.schema["t"].dataType).alias("t")))
    # collect_list leaves out NULL, so a conversation without turns has an empty path.
    ordered = marks.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"]))).alias("path"),
                          F.transform("t", lambda t: t["size"]).alias("sizes"))


def _shared(a: list[tuple], b: list[tuple]) -> int:
    """How many turns two conversations have in common before they part."""
    for depth, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return depth
    return min(len(a), len(b))


def walk_block(paths: list[list[tuple]], sizes: list[list[int]], first: list[int], copies: list[int],
               before: int, after: int) -> list[list]:
    """The trie nodes of some conversations, all different and in order, as the columns of ``NODE``.

    ``before`` and ``after`` tell how many turns the first and the last one share with their neighbours
    outside the block, -1 without a neighbour. Nodes within that reach have a key and hold this
    block's part of every number: parts add up to the whole.
    """
    postings: dict[tuple, int] = {}
    ends: dict[int, int] = {}
    for k, path in enumerate(paths):
        bit = 1 << k
        ends[len(path)] = ends.get(len(path), 0) | bit
        for place in enumerate(path):
            postings[place] = postings.get(place, 0) | bit

    key, parent, depths, begun, members, size, ended, leaves = [], [], [], [], [], [], [], []
    last = 1 << (len(paths) - 1)
    stack = [((1 << len(paths)) - 1, 0, -1, 0)]
    while stack:
        those, depth, above, one = stack.pop()
        node = len(depths)
        earlier, later = those & 1 and depth <= before, those & last and depth <= after
        name = None
        if earlier or later:
            turn = paths[one][depth - 1] if depth else ()
            name = hashlib.blake2b((key[above] if depth else b"") + repr(turn).encode(), digest_size=16).digest()
        key.append(name)
        parent.append(above)
        depths.append(depth)
        begun.append(bool(earlier))
        members.append(those.bit_count())
        size.append(sizes[one][depth - 1] if depth else 0)
        done = those & ends.get(depth, 0)
        ended.append(done.bit_length() - 1)
        rest = those ^ done
        leaves.append(int(not rest and not later))
        while rest:
            one = (rest & -rest).bit_length() - 1
            child = rest & postings[depth, paths[one][depth]]
            stack.append((child, depth + 1, node, one))
            rest ^= child

    count = len(depths)
    children, saved, extra = [0] * count, [0] * count, [0] * count
    least = [first[k] if k >= 0 else None for k in ended]
    for node in range(count - 1, -1, -1):
        k = ended[node]
        if k >= 0:
            extra[node] += copies[k] - 1
        members[node] += extra[node]
        saved[node] += (members[node] - (not begun[node])) * size[node]
        above = parent[node]
        if above >= 0:
            extra[above] += extra[node]
            children[above] += not begun[node]
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            if least[above] is None or least[node] < least[above]:
                least[above] = least[node]
    up = [(key[a], None if key[a] else least[a]) if a >= 0 else (None, None) for a in parent]
    return [key, [u[0] for u in up], least, [u[1] for u in up], depths, members, children, leaves, saved,
            [first[k] if k >= 0 else None for k in ended]]


def _walk_shard(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """Rows with no copies are the neighbours of the shard: they sort first and last."""
    shard = pa.Table.from_batches(batches).select(["path", "sizes", "first", "copies"])
    rows = []
    for path, sizes, first, copies in zip(*(c.to_pylist() for c in shard.columns)):
        rows.append((list(zip(path[::2], path[1::2])), sizes, first, copies))
    rows.sort(key=lambda r: r[0])
    low, high = int(not rows[0][3]), len(rows) - int(not rows[-1][3])
    types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 5]
    names = [c.split()[0] for c in NODE.split(", ")]
    while low < high:
        end, turns = low, 0
        while end < high and (end == low or (end - low < block and turns + len(rows[end][0]) <= BLOCK_TURNS)):
            turns += len(rows[end][0])
            end += 1
        before = _shared(rows[low - 1][0], rows[low][0]) if low else -1
        after = _shared(rows[end - 1][0], rows[end][0]) if end < len(rows) else -1
        columns = walk_block(*(list(c) for c in zip(*rows[low:end])), before, after)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
        low = end


def prefix_trie(paths: DataFrame, shard_turns: int = 500_000, block: int = 4096) -> DataFrame:
    """The nodes of the trie over all of ``paths`` (:func:`conversation_paths`), the root included.

    A node stands for a distinct run of first turns and has: ``conv_id``, the smallest id that begins
    with it; ``depth``, its turns; ``parent_conv_id`` (NULL for the root); ``n_convs``, all that begin
    with it; ``n_children``; ``n_leaves``, the childless nodes from it on; ``saved_bytes``, what it and
    the nodes below would spare if the text of each were stored once; and ``ends_with``, the smallest id
    of the conversations that end there (NULL if none), which :func:`equal_conversations` lists.
    Without conversations there are no nodes. A conversation's turns pass through one task as hashes,
    never as text. A shard has about ``shard_turns`` turns, a bitset up to ``block`` conversations.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _walk_shard(batches, block)

    kinds = stored(paths.groupBy("path", "sizes").agg(F.min("conv_id").alias("first"), F.count("*").alias("copies")), "trie-paths")
    turns = kinds.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = stored(kinds.repartitionByRange(-(-turns // shard_turns) or 1, "path").withColumn("shard", F.spark_partition_id()), "trie-shards")
    edges = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    # One row for each shard, so a single task orders them.
    order = Window.partitionBy(F.lit(0)).orderBy("shard")
    edges = edges.select("shard", F.array(F.lag("high").over(order), F.lead("low").over(order)).alias("beside"))
    beside = edges.select("shard", F.explode("beside").alias("path")).filter("path is not null").select(
        "path", F.array().cast("array<int>").alias("sizes"), F.lit(None).cast("long").alias("first"), F.lit(0).cast("long").alias("copies"), "shard")
    nodes = stored(shards.unionByName(beside).groupBy("shard").applyInArrow(walk, NODE), "trie-nodes")

    parts = nodes.filter("key is not null").groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")),
        F.max("ends_with").alias("ends_with"))
    parts = stored(parts.withColumn("parent_conv_id", F.lit(None).cast("long")), "trie-edges")
    above = parts.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    whole = nodes.filter("key is null").unionByName(parts).join(small_side(above), "parent_key", "left")
    return whole.select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
                        "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_with")


def equal_conversations(paths: DataFrame) -> DataFrame:
    """``(ends_with, ids_sha256)``: for each set of equal conversations its smallest id, and the SHA-256
    of all its ids in ascending order, written in decimal and joined by commas.

    The ids of a set stream past one task in order and are never held together."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, first, state, out = None, None, None, []
        for batch in batches:
            for a, b, conv in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (a, b) == now:
                    state.update(b",%d" % conv)
                    continue
                if now:
                    out.append((first, state.hexdigest()))
                now, first, state = (a, b), conv, hashlib.sha256(b"%d" % conv)
            yield rows(out)
            out = []
        if now:
            yield rows([(first, state.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())],
                                          ["ends_with", "ids_sha256"])

    named = paths.select(F.xxhash64("path").alias("a"), F.xxhash64(F.lit(1), "path").alias("b"), F.col("conv_id").cast("long").alias("conv_id"))
    return named.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(digest, "ends_with long, ids_sha256 string")
