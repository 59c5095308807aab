"""Jobs without an expected-result statement, checked against plain Python over the same tables."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from compare import normalize
from gavel.plans import table_jobs
from gavel.schema import CANONICAL_COLUMNS


def _python_rows(tables: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _decode(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_decode_and_filter_keys(spark, tables):
    msgs = _python_rows(tables, "auction_messages")
    want = Counter((_decode(m["key"]), _decode(m["value"])) for m in msgs)
    got = Counter(tuple(r) for r in table_jobs.decode_messages(spark, tables).collect())
    assert got == want
    kept = Counter((m["partition"], m["offset"], _decode(m["key"]), _decode(m["value"])) for m in msgs
                   if m["key"] is not None and not (_decode(m["key"]).isascii() and _decode(m["key"]).isdigit()))
    assert Counter(tuple(r) for r in table_jobs.filter_keys(spark, tables).collect()) == kept


def _json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return v  # nested: compared after parsing


def test_parse_payload_and_clean_values(spark, tables):
    msgs = _python_rows(tables, "auction_messages")
    want, want_clean = {}, {}
    for m in msgs:
        key = _decode(m["key"])
        if key is None or (key.isascii() and key.isdigit()):
            continue
        text = _decode(m["value"])
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            want[(m["partition"], m["offset"])] = None
            continue
        want[(m["partition"], m["offset"])] = {k: _json_text(v) for k, v in obj.items()}
        want_clean[(m["partition"], m["offset"])] = {
            k: (None if v in (None, "", "null") else v.replace("\n", ""))
            for k, v in want[(m["partition"], m["offset"])].items() if not isinstance(v, (dict, list))}
    got = {(r.partition, r.offset): r.payload for r in table_jobs.parse_payload(spark, tables).collect()}
    assert got.keys() == want.keys()
    for k, payload in got.items():
        if want[k] is None:
            assert payload is None, k
            continue
        assert payload.keys() == want[k].keys(), k
        for name, value in want[k].items():
            if isinstance(value, (dict, list)):
                assert json.loads(payload[name]) == value
            else:
                assert payload[name] == value, (k, name)
    cleaned = {(r.partition, r.offset): r.cleaned for r in table_jobs.clean_values(spark, tables).collect()}
    assert cleaned.keys() == want_clean.keys()
    for k, c in want_clean.items():
        assert {n: v for n, v in cleaned[k].items() if n in c} == c


def test_message_replays(spark, tables):
    msgs = _python_rows(tables, "auction_messages")
    groups = defaultdict(list)
    for m in msgs:
        if m["value"] is not None:
            groups[(None if m["key"] is None else bytes(m["key"]), bytes(m["value"]))].append(m["timestamp"])
    want = Counter()
    for (k, v), ts in groups.items():
        if len(ts) >= 2:
            want[(_decode(k), hashlib.sha256(v).hexdigest(), len(ts), normalize(min(ts)), normalize(max(ts)))] += 1
    got = Counter(tuple(normalize(x) for x in r) for r in table_jobs.message_replays(spark, tables).collect())
    assert got == want


def test_preview_rows_are_a_sample_of_the_batch(spark, tables):
    batch = Counter(tuple(r) for r in table_jobs.union_records(spark, tables).collect())
    preview = Counter(tuple(r) for r in table_jobs.preview_rows(spark, tables).collect())
    assert sum(preview.values()) == min(100, sum(batch.values()))
    assert all(batch[row] >= n for row, n in preview.items())


def _typed_master(spark, tables):
    return [r.asDict() for r in table_jobs.master_of(spark, tables).collect()]


def test_approx_distinct_artists_per_house(spark, tables):
    import re
    exact = defaultdict(set)
    for r in _typed_master(spark, tables):
        toks = sorted({t.lower() for t in re.findall(r"[^\W_]+", r["auction_sale_organization"] or "")})
        house = " ".join(toks) if toks else None
        exact[house]
        if r["artfacts_artist_id"] is not None:
            exact[house].add(r["artfacts_artist_id"])
    got = {r.house: r.artists for r in table_jobs.approx_distinct_artists_per_house(spark, tables).collect()}
    assert got.keys() == exact.keys()
    within = [abs(got[h] - len(a)) <= 0.05 * len(a) for h, a in exact.items()]
    assert sum(within) >= 0.95 * len(within)
    assert all(abs(got[h] - len(a)) <= 0.15 * len(a) for h, a in exact.items())


def test_approx_realized_price_percentiles(spark, tables):
    from decimal import Decimal
    by_year = defaultdict(list)
    for r in table_jobs.numeric_price_bounds(spark, tables).collect():
        if r.realized_usd is not None and r.sale_date is not None:
            by_year[r.sale_date.year].append(r.realized_usd)
    got = {r.sale_year: r for r in table_jobs.approx_realized_price_percentiles(spark, tables).collect()}
    assert got.keys() == by_year.keys()
    for year, prices in by_year.items():
        prices.sort()
        n = len(prices)
        row = got[year]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == Decimal(value)]
            assert any(abs(r - q * n) <= max(1, 0.01 * n) for r in ranks), (year, q)


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def test_match_clusters_equal_union_find(spark, tables):
    import re

    def toks(s):
        return frozenset(t.lower() for t in re.findall(r"[^\W_]+", s or ""))

    def within(a, b):  # b's tokens are all in a (empty only inside empty)
        return (not a) if not b else b <= a

    nodes = list({tuple(r[c] for c in CANONICAL_COLUMNS) for r in _typed_master(spark, tables)})
    parent = list(range(len(nodes)))
    idx = {c: i for i, c in enumerate(CANONICAL_COLUMNS)}
    groups = defaultdict(list)
    for n, row in enumerate(nodes):
        if row[idx["artfacts_artist_id"]] is not None:
            groups[(row[idx["artfacts_artist_id"]], row[idx["lot"]], row[idx["sale_date"]])].append(n)
    for members in groups.values():
        for a in members:
            for b in members:
                if a < b:
                    oa, ob = toks(nodes[a][idx["auction_sale_organization"]]), toks(nodes[b][idx["auction_sale_organization"]])
                    ta, tb = toks(nodes[a][idx["auction_sale_title"]]), toks(nodes[b][idx["auction_sale_title"]])
                    if (within(oa, ob) or within(ob, oa)) and (within(ta, tb) or within(tb, ta)):
                        parent[_find(parent, a)] = _find(parent, b)
    sizes = Counter(_find(parent, n) for n in range(len(nodes)))
    want = Counter(tuple(normalize(x) for x in nodes[n]) + (sizes[_find(parent, n)],) for n in range(len(nodes)))
    got = Counter(tuple(normalize(x) for x in r) for r in table_jobs.match_clusters(spark, tables).collect())
    assert got == want


def test_warehouse_query_scan_finds_new_records(spark, tables):
    got = Counter(tuple(r) for r in table_jobs.warehouse_query_scan(spark, tables).collect())
    want = Counter(tuple(r) for r in table_jobs.new_records(spark, tables).collect())
    assert got == want


def test_ingest_with_quarantine_law(spark, tables):
    rejects = table_jobs.ingest_with_quarantine(spark, tables)
    staged = table_jobs.union_records(spark, tables).count()
    kept = table_jobs.filter_keys(spark, tables).count()
    assert rejects.count() + staged == kept
    routes = {(r.partition, r.offset): r.route for r in table_jobs.route_sources(spark, tables).collect()}
    for r in rejects.collect():
        assert routes[(r.partition, r.offset)] == r.reason


def test_estimate_accuracy_by_house(spark, tables):
    import re
    from decimal import Decimal

    groups = defaultdict(list)
    master = table_jobs.master_of(spark, tables)
    bounds = table_jobs.numeric_price_bounds(spark, tables).collect()
    houses = [r.auction_sale_organization for r in master.select("auction_sale_organization").collect()]
    for house, r in zip(houses, bounds):
        toks = sorted({t.lower() for t in re.findall(r"[^\W_]+", house or "")})
        groups[(" ".join(toks) or None, r.sale_date.year if r.sale_date else None)].append(r)
    got = {(r.house, r.sale_year): r for r in table_jobs.estimate_accuracy_by_house(spark, tables).collect()}
    assert got.keys() == groups.keys()
    for key, rows_ in groups.items():
        sold = [r for r in rows_ if r.realized_usd is not None]
        est = [r for r in sold if r.estimate_low_usd is not None and r.estimate_high_usd is not None]
        g = got[key]
        assert (g.lots, g.sold_lots, g.estimated_sold) == (len(rows_), len(sold), len(est))
        assert g.within_estimate == sum(1 for r in est if r.estimate_low_usd <= r.realized_usd <= r.estimate_high_usd)
        assert g.above_estimate == sum(1 for r in est if r.realized_usd > r.estimate_high_usd)
        ratios = sorted(float(r.realized_usd / ((r.estimate_low_usd + r.estimate_high_usd) / 2))
                        for r in est if r.estimate_low_usd + r.estimate_high_usd > Decimal(0))
        if not ratios:
            assert g.median_ratio is None
            continue
        n = len(ratios)
        ranks = [i + 1 for i, x in enumerate(ratios) if abs(x - g.median_ratio) <= 1e-9 * max(1.0, abs(x))]
        assert any(abs(r - 0.5 * n) <= max(1, 0.01 * n) for r in ranks), key
