"""The conversation trie against one built with plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from pubsift.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node long, depth string"
# Chat turns made up for these tests.
ROWS = [
    (1, 0, "user", "hello"), (1, 1, "bot", "hi é"), (1, 2, "user", "bye"),
    (2, 1, "bot", "hi é"), (2, 0, "user", "hello"),
    (3, None, "user", "hello"), (3, 5, "bot", "other"),
    (4, 0, None, None), (5, 0, "", ""), (5, 1, None, "x"),
    (6, 0, "user", "hello"), (6, 1, "bot", "hi é"),
    (7, 0, "bot", "hello"),
    (8, 0, "user", "again"), (8, 0, "user", "again"),
    (None, 0, "user", "hello"),
]


def plain_trie(conversations):
    """Rows of the trie of ``{id: [(role, text), ...]}``."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        path = tuple(turns)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
        ends[path].append(conv)
    rows = {}
    for path in sorted(members, key=len, reverse=True):
        below = [rows[child] for child in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        rows[path] = (
            min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
            sum(r[5] for r in below) or 1, own + sum(r[6] for r in below),
            hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest(),
        )
    return sorted(rows.values(), key=str)


def in_order(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in found.items()}


def test_trie_of_odd_conversations(spark, folder):
    turns = spark.createDataFrame([(*r, 7, "clash") for r in ROWS], SCHEMA).repartition(3)
    named = spark.createDataFrame([(i, 0) for i in (1, 2, 70, 71, None, 70)], "conv_id long, conv long")
    got = prefixes.prefix_trie(turns, folder, named).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie({**in_order(ROWS), 70: [], 71: []})


@pytest.mark.parametrize("together", [2, 1 << 16])
def test_random_tries_in_small_pieces(spark, folder, monkeypatch, together):
    monkeypatch.setattr(prefixes, "TOGETHER", together)
    chance = random.Random(together)
    rows = [(c, t, chance.choice("ab"), chance.choice(["", "x", "yy"])) for c in range(60) for t in range(chance.randrange(9))]
    rows += [(100, t, "a", "x") for t in range(40)] + [(101, t, "a", "x") for t in range(37)]
    turns = spark.createDataFrame([(*r, 7, "clash") for r in rows], SCHEMA).repartition(5)
    got = prefixes.prefix_trie(turns, folder).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(in_order(rows))


def test_no_conversation_gives_no_node(spark, folder):
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA), folder).count() == 0


def test_list_ranks_of_a_shuffled_list(spark, folder):
    order = list(range(1, 500))
    random.Random(5).shuffle(order)
    arcs = spark.createDataFrame(list(zip(order, [*order[1:], None])), "arc long, next long")
    got = dict(prefixes.list_ranks(arcs, folder).collect())
    assert got == {arc: len(order) - i for i, arc in enumerate(order)}
