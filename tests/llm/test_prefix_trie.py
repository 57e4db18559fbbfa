"""The conversation trie against a dictionary of all beginnings."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string, depth string"


def nodes(conversations):
    """Every node as the operator gives it; ``conversations`` maps ids to lists of (role, text)."""
    begun, ended, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            begun[tuple(turns[:depth])].append(conv)
        for depth in range(len(turns)):
            children[tuple(turns[:depth])].add(turns[depth])
        ended[tuple(turns)].append(conv)
    leaves, saved = Counter(), Counter()
    for node, members in begun.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members) - 1) * len(node[-1][1].encode()) if node else 0
    return Counter(
        (min(members), len(node), min(begun[node[:-1]]) if node else None, len(members), len(children[node]), leaves[node],
         saved[node], min(ended.get(node, ()), default=None)) for node, members in begun.items()), ended


def made_up_conversations():
    """Chat turns made up for the test: shared beginnings, one chat that most users had, and a long one."""
    rng = random.Random(2)
    said = [("user", "Hallo"), ("bot", "Grüß dich"), ("user", ""), ("bot", "Hallo"), ("user", "日本")]
    chats = {conv: [rng.choice(said) for _ in range(rng.randint(1, 7))] for conv in range(100, 400)}
    chats |= {conv: said[:4] for conv in range(500, 700)}
    chats[7] = [said[k % 3] for k in range(300)]
    return chats


@pytest.mark.parametrize("shard_turns, block", [(500_000, 4096), (200, 16), (60, 1)])
def test_every_node(spark, shard_turns, block):
    chats = made_up_conversations()
    turns = [(conv, k, role, text or None, "x", "y") for conv, said in chats.items() for k, (role, text) in enumerate(said)]
    random.Random(1).shuffle(turns)
    chats |= {3: [], 4: []}
    everyone = spark.createDataFrame([(conv,) for conv in chats], "conv_id long")
    paths = prefix_trie.conversation_paths(spark.createDataFrame(turns, SCHEMA), everyone)
    want, ended = nodes(chats)
    assert Counter(tuple(r) for r in prefix_trie.prefix_trie(paths, shard_turns, block).collect()) == want
    digests = {r.ends_with: r.ids_sha256 for r in prefix_trie.equal_conversations(paths).collect()}
    assert digests == {min(ids): hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() for ids in ended.values()}


def test_turns_without_a_number_come_first_and_repeats_count(spark):
    rows = [(1, None, "user", "b"), (1, 2, "user", "c"), (1, 2, "user", "c"), (2, 0, "user", "b")]
    paths = prefix_trie.conversation_paths(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert [tuple(r)[:4] for r in prefix_trie.prefix_trie(paths).orderBy("depth").collect()] == [
        (1, 0, None, 2), (1, 1, 1, 2), (1, 2, 1, 1), (1, 3, 1, 1)]


def test_no_conversations(spark):
    paths = prefix_trie.conversation_paths(spark.createDataFrame([], SCHEMA))
    assert prefix_trie.prefix_trie(paths).collect() == [] == prefix_trie.equal_conversations(paths).collect()
