"""Matching and merging: hand-built scenarios and a brute-force check on random small tables."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gavel.operators import matching, merge, reports
from gavel.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA

D = dt.date(2021, 3, 7)


def rec(**kw):
    base = dict.fromkeys(CANONICAL_COLUMNS)
    base.update(record_source="mutualart", artfacts_artist_id=101, lot="12", sale_date=D,
                auction_sale_organization="North House London", auction_sale_title="Modern Art Evening Sale")
    base.update(kw)
    return tuple(base[c] for c in CANONICAL_COLUMNS)


def df(spark, rows):
    return spark.createDataFrame(rows, CANONICAL_SCHEMA)


def rows_of(frame):
    return Counter(tuple(r) for r in frame.select(*CANONICAL_COLUMNS).collect())


def as_dicts(frame):
    return [r.asDict() for r in frame.collect()]


def test_empty_master_inserts(spark):
    out = merge.upsert(df(spark, []), df(spark, [rec()]))
    assert rows_of(out) == Counter([rec()])


def test_empty_batch_leaves_master(spark):
    out = merge.upsert(df(spark, [rec()]), df(spark, []))
    assert rows_of(out) == Counter([rec()])


def test_artsy_master_keeps_values_and_fills_gaps(spark):
    master = rec(record_source="artsy", source_artist_id="a-9", title="Blue Field", medium=None,
                 estimate_price="US$1,000–US$2,000", edition=None, location="London", category="Painting")
    incoming = rec(record_source="mutualart", source_artist_id="m-7", title="Blue", medium="Oil on canvas",
                   estimate_price="US$9", edition="3/10", auction_sale_organization="north house",
                   auction_sale_title="modern art", category=None)
    (m,) = as_dicts(merge.upsert(df(spark, [master]), df(spark, [incoming])))
    assert m["record_source"] == "artsy" and m["source_artist_id"] == "a-9"
    assert m["title"] == "Blue Field" and m["medium"] == "Oil on canvas"
    assert m["estimate_price"] == "US$1,000–US$2,000" and m["edition"] == "3/10"
    assert m["category"] == "Painting" and m["auction_sale_organization"] == "North House London"


def test_mutualart_master_takes_incoming_even_null(spark):
    master = rec(record_source="mutualart", medium="Oil", edition="3/10", source_artist_id="m-1")
    incoming = rec(record_source="artsy", medium=None, edition="1/5", source_artist_id=None)
    (m,) = as_dicts(merge.upsert(df(spark, [master]), df(spark, [incoming])))
    assert m["medium"] is None and m["edition"] == "3/10"
    assert m["record_source"] == "artsy" and m["source_artist_id"] is None


@pytest.mark.parametrize("master_house,incoming_house,matches", [
    ("North House London", "north house", True),
    ("North House", "North House London", False),
    ("North House", None, False),
    (None, None, True),
    ("North House, London!", "LONDON north", True),
])
def test_house_containment(spark, master_house, incoming_house, matches):
    m = df(spark, [rec(auction_sale_organization=master_house)])
    i = df(spark, [rec(auction_sale_organization=incoming_house)])
    assert matching.match_records(m, i).count() == (1 if matches else 0)
    assert matching.new_records(m, i).count() == (0 if matches else 1)


def test_missing_lot_and_date_match_each_other(spark):
    m = df(spark, [rec(lot=None, sale_date=None)])
    i = df(spark, [rec(lot=None, sale_date=None)])
    assert matching.match_records(m, i).count() == 1


def test_missing_artist_never_matches(spark):
    m = df(spark, [rec(artfacts_artist_id=None)])
    i = df(spark, [rec(artfacts_artist_id=None)])
    assert matching.match_records(m, i).count() == 0
    assert merge.upsert(m, i).count() == 2


def test_copies_multiply(spark):
    m = df(spark, [rec()] * 2)
    i = df(spark, [rec(title="x")] * 3)
    assert matching.match_records(m, i).count() == 6
    assert merge.upsert(m, i).count() == 6


def test_repeated_runs_of_identical_rows_double(spark):
    batch = df(spark, [rec(), rec()])
    master = df(spark, [])
    counts = []
    for _ in range(3):
        master = spark.createDataFrame(merge.upsert(master, batch).collect(), CANONICAL_SCHEMA)
        counts.append(master.count())
    assert counts == [2, 4, 8]


# ---------------------------------------------------------------- brute force

_TOKEN = re.compile(r"[^\W_]+")


def tokens(s):
    return set() if s is None else {t.lower() for t in _TOKEN.findall(s)}


def contains_all(a, b):
    ta, tb = tokens(a), tokens(b)
    return (not ta) if not tb else tb <= ta


def matches(m, i):
    M, I = dict(zip(CANONICAL_COLUMNS, m)), dict(zip(CANONICAL_COLUMNS, i))
    return (M["artfacts_artist_id"] is not None and M["artfacts_artist_id"] == I["artfacts_artist_id"]
            and M["lot"] == I["lot"] and M["sale_date"] == I["sale_date"]
            and contains_all(M["auction_sale_organization"], I["auction_sale_organization"])
            and contains_all(M["auction_sale_title"], I["auction_sale_title"]))


def merged(m, i):
    M, I = dict(zip(CANONICAL_COLUMNS, m)), dict(zip(CANONICAL_COLUMNS, i))
    art = M["record_source"] == "artsy"
    out = {}
    for c in CANONICAL_COLUMNS:
        rule = merge.MERGE_RULES[c]
        if rule == "preferred_source":
            out[c] = (M[c] if M[c] is not None else I[c]) if art else I[c]
        elif rule == "provenance":
            out[c] = M[c] if art else I[c]
        elif rule == "first_non_null":
            out[c] = M[c] if M[c] is not None else I[c]
        else:
            out[c] = M[c]
    return tuple(out[c] for c in CANONICAL_COLUMNS)


def brute_upsert(master, incoming):
    out = [m for m in master if not any(matches(m, i) for i in incoming)]
    out += [merged(m, i) for m in master for i in incoming if matches(m, i)]
    out += [i for i in incoming if not any(matches(m, i) for m in master)]
    return Counter(out)


HOUSES = [None, "", "North House", "north house london", "North House London", "House North", "Óbuda Hall",
          "óbuda", "ÓBUDA HALL ", "&", "South-House", "south house", "North  House", "nord"]
TITLES = [None, "Modern Art", "modern art evening sale", "Evening", "Modern", "Art Modern!", ""]


def random_rows(rng, n):
    rows = []
    for _ in range(n):
        r = rec(record_source=rng.choice(["artsy", "mutualart", None, "Artsy"]),
                artfacts_artist_id=rng.choice([1, 2, None]),
                lot=rng.choice(["1", "2", None]),
                sale_date=rng.choice([D, None]),
                auction_sale_organization=rng.choice(HOUSES),
                auction_sale_title=rng.choice(TITLES),
                title=rng.choice([None, "a", "b"]), edition=rng.choice([None, "1/5"]),
                category=rng.choice([None, "Print"]), source_artist_id=rng.choice([None, "s1", "s2"]))
        rows.append(r)
        if rng.random() < 0.15:
            rows.append(r)  # an exact copy
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_upsert_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    master, incoming = random_rows(rng, 60), random_rows(rng, 40)
    m, i = df(spark, master), df(spark, incoming)
    mt = matching.Matcher(m, i)
    assert rows_of(merge.upsert(m, i, mt)) == brute_upsert(master, incoming)
    pairs = sum(1 for a in master for b in incoming if matches(a, b))
    unmatched = sum(1 for a in master if not any(matches(a, b) for b in incoming))
    new = sum(1 for b in incoming if not any(matches(a, b) for a in master))
    summary = reports.upsert_change_summary(m, i).first().asDict()
    assert summary["matched_pairs"] == pairs == mt.pairs().count()
    assert summary["untouched_master"] == unmatched == mt.unmatched_master().count()
    assert summary["new_records"] == new == mt.new_incoming().count()
    assert summary["master_after"] == unmatched + pairs + new


@pytest.mark.parametrize("seed", [4, 5])
def test_batch_self_matches_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    batch = random_rows(rng, 50)
    got = {tuple(r[:18]): (r["copies"], r["partners"])
           for r in reports.incoming_self_matches(df(spark, batch)).collect()}
    copies = Counter(batch)
    want = {}
    for row, n in copies.items():
        partners = sum(1 for other in batch if matches(row, other)) - 1
        if partners >= 1:
            want[row] = (n, partners)
    assert got == want


def test_contains_all_pairs_cover_every_key_pair(spark):
    rng = random.Random(7)
    master, incoming = random_rows(rng, 30), random_rows(rng, 30)
    got = matching.contains_all_pairs(df(spark, master), df(spark, incoming))
    keyed = [(a, b) for a in master for b in incoming
             if a[1] is not None and a[1] == b[1] and a[11] == b[11] and a[13] == b[13]]
    assert got.count() == len(keyed)
    flags = Counter((r.master_organization, r.incoming_organization, r.organization_contained) for r in got.collect())
    want = Counter((a[12], b[12], contains_all(a[12], b[12])) for a, b in keyed)
    assert flags == want


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, data_dir, parts):
    import os

    from gavel.plans import table_jobs

    tables = os.path.join(data_dir, "odd")
    master, incoming = table_jobs.master_of(spark, tables), table_jobs.incoming_of(spark, tables)
    base = rows_of(merge.upsert(master, incoming))
    shuffled = rows_of(merge.upsert(master.repartition(parts), incoming.repartition(parts)))
    assert shuffled == base


def _copies(spark, row, n):
    from pyspark.sql import functions as F

    return spark.range(n).select(*[F.lit(v).cast(f.dataType).alias(f.name)
                                   for v, f in zip(row, CANONICAL_SCHEMA.fields)])


def test_hot_copy_group_is_counted_without_building_pairs(spark):
    import time

    # One record copied 20,000 times on each side next to a few ordinary rows:
    # 400 million matching row pairs, which the counting reports never build.
    hot_master = rec(lot=None, sale_date=None, auction_sale_organization="North House London")
    hot_incoming = rec(lot=None, sale_date=None, auction_sale_organization="north house")
    master = df(spark, [rec(lot="1"), rec(lot="2")]).unionByName(_copies(spark, hot_master, 20_000))
    incoming = df(spark, [rec(lot="1")]).unionByName(_copies(spark, hot_incoming, 20_000))
    start = time.time()
    summary = reports.upsert_change_summary(master, incoming).first().asDict()
    assert summary["matched_pairs"] == 20_000 * 20_000 + 1
    assert summary["untouched_master"] == 1 and summary["new_records"] == 0
    assert summary["master_after"] == 1 + 20_000 * 20_000 + 1
    assert time.time() - start < 120


@pytest.mark.parametrize("seed", [21, 22])
def test_replaying_a_one_to_one_batch_changes_nothing(spark, seed):
    rng = random.Random(seed)
    master, batch = [], []
    for lot in range(40):
        source = rng.choice(["artsy", "mutualart"])
        m = rec(lot=str(lot), record_source=source, title=rng.choice([None, "a"]), edition=rng.choice([None, "1/5"]),
                auction_sale_organization=rng.choice(["North House London", "Óbuda Hall"]))
        master.append(m)
        if rng.random() < 0.7:  # a matching record with a shorter house name and other values
            batch.append(rec(lot=str(lot), record_source=rng.choice(["artsy", "mutualart"]),
                             title=rng.choice([None, "b"]), edition=rng.choice([None, "2/5"]),
                             auction_sale_organization=m[12].split(" ")[0]))
        else:  # a record for a lot the master does not have
            batch.append(rec(lot=f"new-{lot}", title="c"))
    once = merge.upsert(df(spark, master), df(spark, batch))
    once_rows = rows_of(once)
    twice = merge.upsert(spark.createDataFrame(list(once_rows.elements()), CANONICAL_SCHEMA), df(spark, batch))
    assert rows_of(twice) == once_rows


def test_a_hot_artist_is_compared_by_title_too(spark):
    # One artist, one house, no lots or dates: only the sale titles tell the records apart.
    rows = [rec(lot=None, sale_date=None, auction_sale_title=f"Evening Sale collection{k:05d}") for k in range(20_000)]
    mt = matching.Matcher(df(spark, rows), df(spark, rows))
    keys = ["artist", "probe", "title_probe"]
    compared = matching.probed_master(mt.master_sigs).join(
        matching.probed_incoming(mt.incoming_sigs), [F.col(f"m_{k}") == F.col(f"i_{k}") for k in keys])
    assert compared.count() == mt.sig_pairs.count() == 20_000
