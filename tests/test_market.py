"""Market jobs against plain Python over whole tables, and on small tables with ties and limits."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from gavel.functions import price_low
from gavel.operators import market, sales_history, spelling
from gavel.plans import table_jobs
from gavel.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA
from test_sales_history import _houses, tables  # the tables that the history is tested on

DAY = dt.timedelta(days=1)


def _priced(df) -> list:
    return df.withColumn("usd", price_low("realized_price")).collect()


def _sales(spark, tables) -> list:
    return _priced(table_jobs._all_sales(spark, tables).distinct())


def _rounded(rows) -> Counter:
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def record(**given):
    return tuple(given.get(c) for c in CANONICAL_COLUMNS)


def _check_prices(batch, sales) -> Counter:
    known, out = defaultdict(list), []
    for s in sales:
        if None not in (s.usd, s.artfacts_artist_id, s.medium, s.sale_date):
            known[s.artfacts_artist_id, s.medium].append((s.sale_date, s.usd))
    for r in batch:
        prices = sorted(usd for day, usd in known[r.artfacts_artist_id, r.medium] if r.sale_date and DAY <= r.sale_date - day <= 1826 * DAY)
        median = prices[(len(prices) + 1) // 2 - 1] if prices else None
        ratio = round(float(r.usd) / float(median), 9) if median and r.usd is not None else None
        out.append((r.artfacts_artist_id, r.lot, r.sale_date, r.medium, r.usd, len(prices), median, ratio))
    return Counter(out)


def test_staged_prices(spark, tables):
    want = _check_prices(_priced(table_jobs.incoming_of(spark, tables)), _sales(spark, tables))
    assert _rounded(table_jobs.staged_price_check(spark, tables).collect()) == want


def test_staged_prices_of_a_prolific_artist(spark):
    rng, first = random.Random(1), dt.date(2000, 1, 1)

    def rows(n, **more):
        return [record(artfacts_artist_id=1, medium="oil", lot=str(k), sale_date=first + rng.randrange(6000) * DAY,
                       realized_price=f"US${rng.randrange(50)}", **more) for k in range(n)]
    sales = spark.createDataFrame(rows(3000) + [record(artfacts_artist_id=1, medium="oil", sale_date=first, realized_price="US$7")], CANONICAL_SCHEMA)
    limits = [record(artfacts_artist_id=1, medium="oil", sale_date=first + d * DAY, realized_price="US$5") for d in (0, 1, 1826, 1827)]
    batch = spark.createDataFrame(rows(200) + limits, CANONICAL_SCHEMA)
    assert _rounded(market.staged_price_check(batch, sales).collect()) == _check_prices(_priced(batch), _priced(sales.distinct()))


def test_previous_sales(spark, tables):
    history = defaultdict(list)
    for r in table_jobs.lot_price_history(spark, tables).collect():
        history[r[:5]].append(r)
    batch = table_jobs.incoming_of(spark, tables)
    keyed = batch.select("title", "lot", "sale_date", price_low("realized_price").alias("usd"), *sales_history.artwork_columns()).collect()
    want = []
    for r in keyed:
        earlier = [s for s in history[r[4:]] if s.sale_date and r.sale_date and s.sale_date < r.sale_date]
        best = min(earlier, key=lambda s: (-s.sale_date.toordinal(), -s.realized_usd, s.house is None, s.house or ""), default=None)
        row = (r.artfacts_artist_id, r.title, r.lot, r.sale_date, r.usd)
        ratio = round(float(r.usd) / float(best.realized_usd), 9) if best and r.usd is not None and best.realized_usd else None
        want.append((*row, best.sale_date, best.house, best.realized_usd, (r.sale_date - best.sale_date).days, ratio) if best else (*row, *[None] * 5))
    got = table_jobs.previous_sale_of_lot(spark, tables)
    assert _rounded(got.collect()) == Counter(want)


def test_previous_sale_ties(spark):
    day = dt.date(2010, 5, 1)
    work = (1, "boat", Decimal(10), Decimal(20), None)
    history = spark.createDataFrame(
        [(*work, day, None, Decimal(9), 5), (*work, day, "B", Decimal(9), 5), (*work, day, "A", Decimal(9), 5), (*work, day, "0", Decimal(8), 5),
         (*work, day + DAY, "late", Decimal(99), 5)],
        "artfacts_artist_id int, title_tokens string, height_cm decimal(18,2), width_cm decimal(18,2), depth_cm decimal(18,2), "
        "sale_date date, house string, realized_usd decimal(18,2), sales long")
    rows = [record(artfacts_artist_id=1, title="Boat", converted_dimension="10 x 20cm", sale_date=d) for d in (day, day + DAY, day + 2 * DAY, None)]
    found = sales_history.previous_sales(spark.createDataFrame(rows, CANONICAL_SCHEMA), history).collect()
    assert {(r.sale_date, r.previous_house) for r in found} == {(day, None), (day + DAY, "A"), (day + 2 * DAY, "late"), (None, None)}


def _house_of(spark, tables):
    from test_sales_history import _tokens

    houses = _houses(spark, tables)
    return lambda text: houses.get(_tokens(text), (text, None))


def test_market_totals(spark, tables):
    house_of, groups = _house_of(spark, tables), defaultdict(list)
    for s in _sales(spark, tables):
        if s.usd is not None:
            parts = {"artist": s.artfacts_artist_id, "house": house_of(s.auction_sale_organization)[0], "year": s.sale_date and s.sale_date.year}
            for level in range(8):
                names = [n for k, n in enumerate(parts) if level >> k & 1]
                groups["+".join(names) or "all", *[parts[n] if n in names else None for n in parts]].append(s)
    want = {(*key, len(v), len({s.artfacts_artist_id for s in v} - {None}), sum(s.usd for s in v)) for key, v in groups.items()}
    found = table_jobs.market_totals_by_level(spark, tables).collect()
    assert set(map(tuple, found)) == want and len(found) == len(want)


def test_sale_sessions(spark, tables):
    house_of, days = _house_of(spark, tables), defaultdict(lambda: defaultdict(list))
    for s in _sales(spark, tables):
        if s.sale_date and s.auction_sale_organization is not None:
            days[house_of(s.auction_sale_organization)][s.sale_date].append(s.usd)
    want = set()
    for place, by_day in days.items():
        runs: list[list[dt.date]] = []
        for day in sorted(by_day):
            if runs and day - runs[-1][-1] <= 7 * DAY:
                runs[-1].append(day)
            else:
                runs.append([day])
        for run in runs:
            prices = [usd for day in run for usd in by_day[day]]
            sold = [usd for usd in prices if usd is not None]
            want.add((*place, run[0], run[-1], len(run), len(prices), len(sold), sum(sold)))
    found = table_jobs.sale_sessions(spark, tables).collect()
    assert set(map(tuple, found)) == want and len(found) == len(want)


def test_rolling_percentiles_stay_within_their_error(spark, tables):
    prices = defaultdict(list)
    for s in _priced(table_jobs._all_sales(spark, tables)):
        if s.usd is not None and s.sale_date:
            prices[s.sale_date.year * 12 + s.sale_date.month - 1].append(s.usd)
    found = {r.month.year * 12 + r.month.month - 1: r for r in table_jobs.mergeable_price_sketches(spark, tables).collect()}
    assert set(found) == set(prices)
    for month, r in found.items():
        year = sorted(p for m in range(month - 11, month + 1) for p in prices.get(m, []))
        assert r.n == len(year)
        for got, q in ((r.p50, 0.5), (r.p90, 0.9)):
            ranks = [k for k, p in enumerate(year, 1) if p == got]
            assert min(abs(k - q * len(year)) for k in ranks) <= max(1, 0.01 * len(year))


def test_a_summary_stays_small(spark):
    rows = spark.range(300_000).selectExpr("date'2020-01-01' + cast(id % 60 AS int) AS sale_date", "concat('US$', id) AS realized_price")
    sketches = market.monthly_price_sketches(rows).collect()
    assert len(sketches) == 2 and all(len(r.sketch) < 60_000 for r in sketches)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_misspelled_names_equal_all_pairs(spark):
    rng = random.Random(2)
    curated = ["Dunmere", "Ab", "X", "Kestrel Fine Art", "kestrel art fine", "Ålund & Co", "Bjørn 7"]
    entries = spark.createDataFrame([(k, s, s.upper(), None) for k, s in enumerate(curated)], "entry_id long, spelling string, house string, city string")

    def typo(text: str) -> str:
        for _ in range(rng.randrange(1, 4)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "e", " ", "å", "."]) + text[at + rng.randrange(2):]
        return text
    used = sorted({typo(rng.choice(curated)) for _ in range(400)} | {"...", "", "q"})
    names = spark.createDataFrame([(o, None, 3) for o in used] + [("Dunmere", "DUNMERE", 1)], "organization string, house string, rows long")
    forms = spark.createDataFrame([(s,) for s in used + curated], "text string").select("text", spelling.reduced("text").alias("form"))
    form = dict(map(tuple, forms.collect()))
    # Of the two entries with the same words, the later one counts.
    want = {(o, k, _edits(form[o], form[s]), 3) for o in used for k, s in enumerate(curated) if k != 3 and form[o] and _edits(form[o], form[s]) <= 2}
    found = [(r.organization, r.entry_id, r.edits, r.rows) for r in spelling.misspelled_house_names(names, entries).collect()]
    assert set(found) == want and len(found) == len(want)


@pytest.mark.parametrize("job", [market.market_totals_by_level, market.sale_sessions])
def test_no_sales(spark, job):
    names = spark.createDataFrame([], "entry_id long, spelling string, house string, city string")
    assert job(spark.createDataFrame([], CANONICAL_SCHEMA), names).count() == 0
