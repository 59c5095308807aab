"""The similarity join against all pairs compared in plain Python. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from gavel.llm import jaccard_join
from gavel.llm.jaccard_join import jaccard_components


def _set(text: str | None) -> frozenset[tuple[str, ...]]:
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    return frozenset(tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))) if words else frozenset()


def all_pairs(rows: list[tuple[int, str | None]]) -> Counter:
    sets, part = [_set(text) for _, text in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and part[i] != part[j] and 100 * len(a & b) >= 85 * len(a | b):
                part = [part[j] if p == part[i] else p for p in part]
    least: dict[int, int] = {}
    for (key, _), p in zip(rows, part):
        least[p] = min(least.get(p, key), key)
    return Counter((key, len(s), least[p]) for (key, _), s, p in zip(rows, sets, part))


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = str(rng.randrange(10**6))
    return " ".join(words)


@pytest.mark.parametrize("block, short", [(1000, 32), (7, 2)])
def test_equals_all_pairs(spark, documents, monkeypatch, block, short):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "SHORT_LIST", short)
    rng, rows = random.Random(block), []
    for _ in range(25):
        base = [rng.choice("abcdefghij") * rng.randrange(1, 4) for _ in range(rng.choice([3, 12, 60, 200]))]
        rows += [(len(rows) + k, edited(rng, base, rng.randrange(4))) for k in range(rng.choice([1, 4, 25]))]
    # Texts around the limit, most of which are linked only through others.
    base = [str(k) for k in range(250)]
    rows += [(len(rows) + k, edited(rng, base, 5)) for k in range(60)]
    got = Counter(map(tuple, jaccard_components(documents(*rows)).collect()))
    assert got == all_pairs(rows)


def test_odd_texts(spark, documents):
    rows = [(5, None), (4, ""), (3, " \n"), (9, "One two"), (8, "one TWO"), (7, "one two three"), (6, "É x"), (2, "é x"), (1, "w " * 200_000), (0, "w w w w")]
    assert Counter(map(tuple, jaccard_components(documents(*rows)).collect())) == all_pairs(rows)


def test_repeated_rows_and_null_keys(spark, documents):
    found = jaccard_components(documents((2, "a b c d e"), (2, "a b c d e"), (None, "a b c d e"), (None, "alone"))).collect()
    assert Counter(map(tuple, found)) == {(2, 2, 2): 2, (None, 2, 2): 1, (None, 1, None): 1}


def test_empty_table_and_other_columns(spark, documents):
    assert jaccard_components(documents()).count() == 0
    assert jaccard_components(documents((1, "text")).selectExpr("doc_id", "text", "1 AS vertex", "2 AS part")).count() == 1


def test_lists_by_shingle_are_small(spark, documents, monkeypatch):
    """A set stands in a list for each shingle of its prefix, so what a list has of it must be a few numbers."""
    stored, saved = {}, jaccard_join.saved

    def noted(table, name):
        stored[name] = table.dtypes
        return saved(table, name)

    monkeypatch.setattr(jaccard_join, "saved", noted)
    jaccard_components(documents((1, "a b c d e"), (2, "a b c d f")))
    assert {kind for _, kind in stored["lists"]} <= {"int", "bigint"}
    assert "prefix" not in dict(stored["candidates"])
