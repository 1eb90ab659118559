"""The conversation trie against one that is built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from riskloom.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        children[node[:-1]] += bool(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, m in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(m) - 1) * (len(node[-1][1]) if node else 0)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n], digest(ends[n]))
                  for n, m in members.items())


def rows(frame) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in frame.collect())


@pytest.mark.parametrize("height", [2, 3, 32])
def test_trie_equals_one_built_in_memory(spark, height):
    """Chat turns are made up: few texts, so that conversations share starts, and lengths of up to 40."""
    rng = random.Random(5)
    made = {}
    for c in range(60):
        start = made[rng.randrange(c)][:rng.randrange(40)] if c and rng.random() < 0.7 else []
        made[c * 3000] = made[c] = start + [(rng.choice(["user", ""]), "é" * rng.randrange(3)) for _ in range(rng.randrange(15))]
    made |= {c: made[1] for c in range(9000, 9200)}
    turns = [(c, t, r, x, "other") for c, v in made.items() for t, (r, x) in enumerate(v)]
    rng.shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert rows(prefix_trie(spark.createDataFrame(turns, TURNS), ids, height)) == by_hand(made)


def test_nulls_and_repeated_rows(spark):
    """A null turn comes first, null roles and texts are empty, a repeated row is a turn of its own."""
    turns = [(1, 5, "user", "b", ""), (1, None, None, None, ""), (2, 5, "user", "b", ""), (2, 5, "user", "b", ""),
             (None, 1, "user", "lost", "")]
    got = rows(prefix_trie(spark.createDataFrame(turns, TURNS)))
    assert got == by_hand({1: [("", ""), ("user", "b")], 2: [("user", "b"), ("user", "b")]})


def test_turnless_conversations_and_empty_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert rows(prefix_trie(none)) == []
    assert rows(prefix_trie(none, spark.createDataFrame([(7,), (8,)], "conv_id long"))) == by_hand({7: [], 8: []})


def test_a_long_conversation_spans_stretches_and_bands(spark):
    turns = spark.range(3000).selectExpr("1L as conv_id", "id as turn", "'user' as role", "'x' as text", "'' as node")
    got = rows(prefix_trie(turns))
    assert [r[1] for r in got] == list(range(3001)) and {r[5] for r in got} == {1}
