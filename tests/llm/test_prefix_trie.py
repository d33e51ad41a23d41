"""The conversation tree against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

from postpulse.llm import prefix_trie
from postpulse.llm.prefix_trie import conversation_trie


def plain_trie(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    hashed = lambda node, convs: hashlib.sha256(
        ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest()
    return {(min(convs), len(node)): (min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node],
                                      saved[node], hashed(node, convs)) for node, convs in members.items()}


def nodes(frame):
    rows = frame.collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_tree_of_shared_beginnings(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", 8)  # long conversations then span several blocks
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 16)
    rng = random.Random(4)
    said = {k: [(rng.choice("ua"), rng.choice(["", "yes", "été", "no 🙂"])) for _ in range(rng.randrange(1, 7))] for k in range(120)}
    said |= {500 + k: [("u", "same")] * 3 for k in range(60)}  # made-up copies
    said |= {700 + k: [("u", "deep")] * (40 - k) + [("a", str(k))] * (k % 3) for k in range(30)}
    rows = [(c, turn, role or None, text or None, 1) for c, turns in said.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "u", "no conversation", 1)],
                                  "conv_id bigint, turn bigint, role string, text string, depth int").repartition(5)
    more = spark.createDataFrame([(3,), (900,), (901,), (None,)], "conv_id bigint")
    assert nodes(conversation_trie(turns, more)) == plain_trie(said | {900: [], 901: []})


def test_order_of_odd_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 2, "u", "c"), (1, None, None, "a"), (1, 1, "b", None), (1, 1, "a", "z"), (1, 2, "u", "c"),
                                   (2, None, "", "a")], "conv_id bigint, turn bigint, role string, text string")
    said = {1: [("", "a"), ("a", "z"), ("b", ""), ("u", "c"), ("u", "c")], 2: [("", "a")]}
    assert nodes(conversation_trie(turns)) == plain_trie(said)
    assert conversation_trie(turns.limit(0)).count() == 0
    assert nodes(conversation_trie(turns.limit(0), turns.select("conv_id"))) == plain_trie({1: [], 2: []})
