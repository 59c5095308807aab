"""Connected components of small graphs."""

from __future__ import annotations

import random

from gavel.operators import clusters


def _labels(spark, edges):
    return {r["vertex"]: r["component"] for r in clusters.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}


def test_components_are_named_for_their_smallest_vertex(spark):
    chain = list(range(100, 120))
    random.Random(3).shuffle(chain)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 1), (3, 2), (7, 7), (30, 31), (30, 32), (41, 40), (42, 40), (41, 42)]
    expected = {v: 100 for v in chain} | {1: 1, 2: 1, 3: 1, 30: 30, 31: 30, 32: 30, 40: 40, 41: 40, 42: 40}
    assert _labels(spark, edges) == expected
    assert _labels(spark, []) == {}


def test_stars_need_no_round(spark, monkeypatch):
    monkeypatch.delattr(clusters, "_large_star")
    assert _labels(spark, [(5, 1), (1, 6), (2, 3)]) == {1: 1, 5: 1, 6: 1, 2: 2, 3: 2}
