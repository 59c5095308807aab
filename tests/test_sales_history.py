"""House names, price histories and the price index against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from gavel.plans import table_jobs


def _tokens(text):
    return " ".join(sorted({t.lower() for t in re.findall(r"[^\W_]+", text or "")}))


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _houses(spark, tables):
    newest = {}
    for r in sorted(spark.read.parquet(f"{tables}/house_names.parquet").collect(), key=lambda r: r.entry_id):
        newest[_tokens(r.spelling)] = (r.house, r.city)
    newest.pop("", None)
    return newest


def _records(spark, tables, *more):
    readers = (table_jobs.master_of, table_jobs._past_of, *more)
    return [r for read in readers for r in read(spark, tables).collect()]


def test_spellings_get_the_newest_entry(spark, tables):
    houses = _houses(spark, tables)
    used = Counter(r.auction_sale_organization for r in _records(spark, tables, table_jobs.incoming_of))
    used.pop(None, None)
    got = {r.organization: (r.house, r.city, r.rows) for r in table_jobs.canonical_house_names(spark, tables).collect()}
    assert got == {o: (*houses.get(_tokens(o), (None, None)), n) for o, n in used.items()}


def _history(spark, tables):
    houses, sales = _houses(spark, tables), set()
    for r in _records(spark, tables):
        number = r"([0-9]+(?:\.[0-9]+)?)"
        size = re.search(rf"(?s)\A.*?{number} x {number}(?: x {number})?(cm|mm|m)\Z", r.converted_dimension or "")
        price = re.search(r"[0-9][0-9,]*(?:\.[0-9]+)?", r.realized_price or "") if "US$" in (r.realized_price or "") else None
        if r.artfacts_artist_id is None or not _tokens(r.title) or not size or not price:
            continue
        unit = {"mm": Decimal("0.1"), "cm": 1, "m": 100}[size[4]]
        sides = [(Decimal(x) * unit).quantize(Decimal("0.01"), ROUND_HALF_UP) if x else None for x in size.groups()[:3]]
        house = houses.get(_tokens(r.auction_sale_organization), (r.auction_sale_organization,))[0]
        sales.add((r.artfacts_artist_id, _tokens(r.title), *sides, r.sale_date, house, Decimal(price[0].replace(",", "")).quantize(Decimal("0.01"))))
    return sales


def test_histories_and_index_equal_plain_python(spark, tables):
    expected = _history(spark, tables)
    times = Counter(s[:5] for s in expected)
    assert Counter(tuple(r) for r in table_jobs.lot_price_history(spark, tables).collect()) == Counter((*s, times[s[:5]]) for s in expected)

    sales = [(s[:5], s[5].year, np.log(float(s[7]))) for s in expected if s[5] and s[7] > 0]
    works, years = {w: k for k, w in enumerate({w for w, _, _ in sales})}, sorted({y for _, y, _ in sales})
    design = np.zeros((len(sales), len(works) + len(years)))
    for row, (work, year, _) in enumerate(sales):
        design[row, works[work]] = design[row, len(works) + years.index(year)] = 1
    effects = np.linalg.lstsq(design, np.array([p for _, _, p in sales]), rcond=None)[0][len(works):]
    count = Counter(y for _, y, _ in sales)
    base = max(years, key=lambda y: (count[y], -y))
    linked, of_work = {base}, defaultdict(set)
    for work, year, _ in sales:
        of_work[work].add(year)
    while more := {y for ys in of_work.values() if ys & linked for y in ys} - linked:
        linked |= more
    found = {r.sale_year: r for r in table_jobs.repeat_sale_price_index(spark, tables).collect()}
    assert {y: r.sales for y, r in found.items()} == count
    for k, year in enumerate(years):
        if year in linked:
            assert found[year].price_index == pytest.approx(100 * np.exp(effects[k] - effects[years.index(base)]), rel=1e-6)
        else:
            assert found[year].price_index is None
