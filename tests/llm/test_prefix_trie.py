"""The trie of conversations against a plain one built from lists, and its spilling queue. All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from gavel.llm.prefix_trie import SpillingQueue, prefix_trie, with_totals

TURN = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(talk: dict[int, list[tuple[str, str]]]) -> Counter:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in talk.items():
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved_bytes = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved_bytes[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    return Counter((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path], leaves[path],
                    saved_bytes[path], hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest())
                   for path, convs in members.items())


def trie_of(spark, talk: dict[int, list[tuple[str, str]]]) -> Counter:
    # The extra column has the name of one that the operator makes.
    rows = [(conv, k, role, text, "x") for conv, turns in talk.items() for k, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(conv,) for conv in talk], "conv_id long")
    return Counter(map(tuple, prefix_trie(spark.createDataFrame(rows, TURN), ids).collect()))


def test_equals_a_plain_trie(spark):
    rng = random.Random(3)
    talk = {conv: [(rng.choice("ua"), rng.choice(["yes", "no", "é" * 3])) for _ in range(rng.randrange(6))] for conv in range(-5, 9000, 31)}
    assert trie_of(spark, talk) == plain_trie(talk)


def test_copies_and_a_long_conversation(spark):
    talk = {conv: [("user", "hello"), ("assistant", "hi")] for conv in range(300)}
    talk[300] = [("user", "hello")] + [("assistant", f"line {k}") for k in range(100)]
    talk[301] = [("user", "x" * 500_000)]
    assert trie_of(spark, talk) == plain_trie(talk)


def test_very_long_conversation(spark):
    turns = spark.range(5000).selectExpr("id % 2 AS conv_id", "id AS turn", "'user' AS role", "if(id < 4000, 'same', 'own' || id) AS text")
    found = {(r.depth, r.conv_id): r for r in prefix_trie(turns).collect()}
    assert len(found) == 1 + 2000 + 2 * 500
    assert (found[0, 0].n_convs, found[0, 0].n_leaves, found[0, 0].saved_tokens) == (2, 2, 4 * 2000)
    assert (found[2000, 0].n_children, found[2001, 1].parent_conv_id) == (2, 0)


def test_odd_rows(spark):
    rows = [(1, None, None, "a", ""), (1, 0, "user", None, ""), (None, 0, "user", "lost", ""), (2, 5, "", "a", ""), (2, 9, "user", "", ""),
            (3, 1, "user", "twice", ""), (3, 1, "user", "twice", "")]
    found = Counter(map(tuple, prefix_trie(spark.createDataFrame(rows, TURN)).collect()))
    assert found == plain_trie({1: [("", "a"), ("user", "")], 2: [("", "a"), ("user", "")], 3: [("user", "twice")] * 2})


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], TURN)).count() == 0


@pytest.mark.parametrize("limit", [1, 7, 10_000])
def test_queue_gives_items_in_order(limit):
    rng, queue, held = random.Random(limit), SpillingQueue(limit), []
    for _ in range(3000):
        if held and rng.random() < 0.4:
            held.sort()
            assert queue.first() == held[0]
            assert queue.pop() == held.pop(0)
        else:
            held.append((rng.randrange(100), rng.randrange(100)))
            queue.push(held[-1])
    assert [queue.pop() for _ in held] == sorted(held)
    assert queue.first() is None


def test_totals_do_not_depend_on_the_queue():
    # A root with 50 children of two children each, by falling depth and then key.
    nodes = [(0, 2, k, 0, k // 2, 1, k, 1, 3, 0, 0, 0) for k in range(100)]
    nodes += [(0, 1, k, 1, 0, 2, 2 * k, 2, 5, 0, 0, 0) for k in range(50)] + [(0, 0, 0, 2, -1, -1, 0, 100, 0, 0, 0, 0)]
    found = sorted(with_totals(iter(nodes), 5), key=str)
    assert found == sorted(with_totals(iter(nodes)), key=str)
    assert (0, 0, 2, -1, -1, 0, 100, 50, 100, 250, None) in found
