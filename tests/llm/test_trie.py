"""The prefix trie against a brute-force version.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from accesslens.llm import trie
from accesslens.llm.perfect_hash import PerfectHash


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = set()
    for node, found in members.items():
        below = [x for x in members if x[: len(node)] == node]
        leaf = lambda x: not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in members)
        tokens = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        ended = ",".join(str(c) for c in found if len(conversations[c]) == len(node))
        rows.add(
            (
                *(found[0], len(node), members[node[:-1]][0] if node else None, len(found)),
                *(sum(len(x) == len(node) + 1 for x in below), sum(map(leaf, below)), tokens),
                hashlib.sha256(ended.encode()).hexdigest(),
            )
        )
    return rows


@pytest.mark.parametrize("light, per_shard, block", [(1 << 15, 1 << 15, 1 << 16), (6, 10, 5), (0, 4, 1)])
def test_trie_equals_brute_force(spark, monkeypatch, light, per_shard, block):
    monkeypatch.setattr(trie, "LIGHT_TURNS", light)
    monkeypatch.setattr(trie, "SHARD_NODES", per_shard)
    monkeypatch.setattr(trie, "IDS_PER_BLOCK", block)
    rng = random.Random(light)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["hello  there", "é x", "", "a b c"]))
    conversations = {7: [], 100: [("user", "long " * 5000)] * 60}
    for c in range(10, 90):
        conversations[c] = conversations[c - 1][:] if c > 10 and rng.random() < 0.3 else [turn() for _ in range(rng.randint(1, 5))]
    rows = [
        (c, i if i else None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)
    ]
    rows.append((None, 1, "user", "no id", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(4)
    ids = spark.createDataFrame([(7,), (7,), (10,), (None,)], "conv_id long")
    got = [tuple(r) for r in trie.prefix_trie(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(conversations)


def test_repeated_turns_stay_repeated(spark):
    rows = [(1, 0, "user", "same")] * 3
    got = trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r["depth"] for r in got) == [0, 1, 2, 3]


def test_no_conversations_no_nodes(spark):
    assert trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 50, 30_000])
def test_perfect_hash_fills_every_slot_once(n):
    low, high = np.random.default_rng(n).integers(0, 2**63, (2, n)).astype(np.uint64)
    assert sorted(PerfectHash.build(low, high).slots(low, high)) == list(range(n))
