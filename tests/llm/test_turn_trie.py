"""The trie of conversation openings against one built from plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clausewise.llm import turn_trie

SCHEMA = "conv_id long, position long, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    nodes = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        nodes.append((
            min(convs),
            len(path),
            min(members[path[:-1]]) if path else None,
            len(convs),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in members if q) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return Counter(nodes)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats: many share their first turns, some are equal, one is long, some have no turns."""
    draw = random.Random(5)
    turns = [("user", "Good morning"), ("assistant", "How can I help?"), ("user", "é" * 300), ("", ""), ("user", "x" * 256)]
    found = {i: [turns[0], *draw.choices(turns, k=draw.randint(0, 5))] for i in range(60)}
    found |= {i: [turns[0], turns[1], turns[0]] for i in range(100, 140)}
    found |= {200: [turns[0], turns[1]] * 40, 201: [turns[0], turns[1]] * 40 + [turns[3]], 202: [], 203: [], 204: [("user", "")]}
    return found


@pytest.mark.parametrize("shard_turns", [1, 7, 60, 1 << 18])
def test_nodes_match_plain_dictionaries(spark, conversations, shard_turns):
    rows = [(c, None, None, None, "kept") for c in conversations]
    rows += [(c, i * 3, r or None, t or None, "kept") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "no id", "kept"))
    found = turn_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), shard_turns)
    assert Counter(map(tuple, found.collect())) == expected(conversations)


def test_no_conversations(spark):
    assert turn_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_packed_children_are_found_and_no_others():
    """A node with every second turn as a child, others with a few, and chains."""
    parents = np.array([0] * 50 + [3] * 4 + [7] * 2 + [9, 51])
    turns = np.array([*range(1, 100, 2), 5, 6, 90, 99, 1, 99, 42, 1])
    base, check = turn_trie.pack(parents, turns)
    slots = {0: 0}
    for node, (parent, turn) in enumerate(zip(parents.tolist(), turns.tolist(), strict=True), 1):
        slots[node] = int(base[slots[parent]] + turn)
        assert check[slots[node]] == slots[parent]
    assert len(set(slots.values())) == len(parents) + 1
    assert (check >= 0).sum() == len(parents)
