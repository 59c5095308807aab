"""Source mixing: targets against repeated resharing, and what documents are taken."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gavel.llm import mixing
from gavel.llm.mixing import mix_sources, share_after


def _targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, rest, free = {}, 1.5 * sum(sizes.values()), set(names)
    while free:
        level = rest / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 2 * sizes[s]}
        for s in over or free:
            targets[s] = 2 * sizes[s] if over else weight[s] * level
            rest -= targets[s]
        free -= over or free
    return targets


@pytest.mark.parametrize("bucket", [7, 10_000])
def test_sources_reach_their_targets(documents, monkeypatch, bucket):
    monkeypatch.setattr(mixing, "DOCS_PER_BUCKET", bucket)
    rows = [(i, "w " * (i % 17), f"s{i % 5}" if i % 11 else None) for i in range(300)]
    rows += [(900, None, "s0"), (901, "", "empty"), (902, "w " * 5000, "s1")]
    found = {r["doc_id"]: r for r in mix_sources(documents(*rows)).collect()}
    source = {i: s for i, _, s in rows}
    sizes = {s: sum(found[i]["size"] for i in found if source[i] == s) for s in set(source.values())}
    for name, target in _targets(sizes).items():
        own = [found[i] for i in found if source[i] == name]
        assert all(abs(r["target"] - target) < 1e-6 * (1 + target) and r["source_size"] == sizes[name] for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= 1
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found.values())


def test_reruns_and_partitions_agree(documents):
    docs = documents(*[(i, "w " * (i % 9), f"s{i % 3}") for i in range(200)])
    assert sorted(mix_sources(docs).collect()) == sorted(mix_sources(docs.repartition(7)).collect())
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("weights", [(0.05,), (1.0,), (0.05, 0.5, 1.0), (0.08, 0.09, 0.6)])
def test_buckets_are_even_whatever_the_weights(spark, weights):
    steps = [0.0] * 20
    for w in weights:
        steps[int(w * 20) - 1] += 1 / len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("id") % len(weights) + 1).cast("int"))
    placed = (spark.range(60_000).withColumn("order", -F.log(F.rand(3)) / weight).withColumn("steps", F.array(*map(F.lit, steps)))
              .withColumn("bucket", F.floor((1 - share_after("order", "steps")) * 20)))
    sizes = [r["count"] for r in placed.groupBy("bucket").count().collect()]
    assert max(sizes) < 2 * 3000
