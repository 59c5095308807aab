"""The history of records against plain Python, with records that lie in several tasks. All messages are made up or from the tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from gavel.operators.ingest import canonical_columns, routed_messages
from gavel.operators.matching import signature_columns
from gavel.operators.versions import record_versions
from gavel.plans import table_jobs
from gavel.schema import CANONICAL_COLUMNS


def plain_versions(rows) -> Counter:
    """``rows`` are ``(identity, timestamp, partition, offset, record)``."""
    histories: dict = {}
    for key, at, partition, offset, record in sorted(rows, key=lambda r: r[1:4]):
        versions = histories.setdefault(key, [])
        if versions and versions[-1][2] == record:
            versions[-1][-1] += 1
        else:
            versions.append([partition, offset, record, at, 1])
    return Counter((p, o, *record, n, at, following[3] if following else None, count) for versions in histories.values()
                   for n, ((p, o, record, at, count), following) in enumerate(zip(versions, [*versions[1:], None]), 1))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_of_the_topic(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    accepted = table_jobs._routed(spark, tables).where("route IN ('artsy', 'mutualart')")
    rows = accepted.select("timestamp", "partition", "offset", *canonical_columns()).select("*", *signature_columns("k")).collect()
    want = plain_versions([(tuple(r[21:]), r[0], r[1], r[2], tuple(r[3:21])) for r in rows])
    got = table_jobs.record_version_history(spark, tables)
    assert Counter(map(tuple, got.collect())) == want
    newest = Counter(tuple(r[c] for c in CANONICAL_COLUMNS) for r in table_jobs.latest_message_per_match_key(spark, tables).collect())
    assert Counter(tuple(r[c] for c in CANONICAL_COLUMNS) for r in got.where("valid_to IS NULL").collect()) == newest


def test_one_record_over_many_tasks(spark):
    rng, start = random.Random(4), dt.datetime(2024, 1, 1)
    # Long runs, which go over whole tasks, and short ones; some messages share a timestamp.
    prices = [p for _ in range(60) for p in [rng.choice("123")] * rng.choice([1, 1, 2, 400])]
    payload = ('{"record_source":"artsy","artfacts_artist_id":"1","artsy_artist_id":"a","artfacts_artist_name":"n","title":"t","created_year":"1","medium":"m",'
               '"dimension":"d","estimate_price":"e","realized_price":"%s","lot_number":"1","organization":"o","sale_date":"05 Mar 2021","sale_title":"s","location":"l"}')
    rows = [(b"artist-1", (payload % p).encode(), "topic", k % 3, k, start + dt.timedelta(seconds=k // 2), 0) for k, p in enumerate(prices)]
    rng.shuffle(rows)
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    got = record_versions(routed_messages(messages)).collect()
    in_order = sorted(rows, key=lambda r: (r[5], r[3], r[4]))
    want = plain_versions([(1, r[5], r[3], r[4], (r[1],)) for r in in_order])
    assert Counter((r.partition, r.offset, r.version, r.valid_from, r.valid_to, r.messages) for r in got) == Counter((*w[:2], *w[3:]) for w in want.elements())
    assert sum(r.messages for r in got) == len(prices)
