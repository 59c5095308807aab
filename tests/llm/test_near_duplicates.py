"""Near duplicates against all pairs compared in Python."""

from __future__ import annotations

import random

from gavel.llm.near_duplicates import near_duplicates


def _sets(text):
    words = (text or "").split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _components(rows):
    sets, parent = {i: _sets(t) for i, t in rows}, {i: i for i, _ in rows}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * both >= 75 * len(sets[a] | sets[b]):
                parent[max(top(a), top(b))] = min(top(a), top(b))
    return {i: top(i) for i in sets}


def test_groups_equal_all_pairs_with_chains_of_edits(spark, documents):
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, number = [], 0
    for _ in range(12):
        words = random.choices(vocabulary, k=random.randint(5, 120))
        for _ in range(random.randint(1, 25)):
            rows.append((number, " ".join(words)))
            number += 1
            # Edits pile up, so that the first and last texts of a chain are far apart.
            words = list(words)
            words[random.randrange(len(words))] = random.choice(vocabulary)
    rows += [(number, ""), (number + 1, None), (number + 2, "one two"), (number + 3, "one two"), (number + 4, " \n ")]
    found = {r["doc_id"]: r for r in near_duplicates(documents(*rows)).collect()}
    expected = _components(rows)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert all(r["kept"] == (i == expected[i]) and r["n_shingles"] == len(_sets(dict(rows)[i])) for i, r in found.items())


def test_odd_tables(spark, documents):
    assert near_duplicates(documents()).count() == 0
    repeated = near_duplicates(documents((1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "x"))).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in repeated) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True)]
