"""Cleaning functions on thousands of generated odd strings, against plain Python formulations."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from gavel import functions as fx
from gavel.operators.matching import expand_counts


def _spark_values(spark, fn, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    return [r[1] for r in df.select("i", fn(F.col("s"))).orderBy("i").collect()]


def _random_texts(rng, alphabet, n, max_len=24):
    out = []
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))))
    return out + [None]


PRICE_PIECES = ["1", "2", "0", "9", "12", "345", ",", ",000", ".", " ", "-", "–", "US$", "€", "USD", "Not Sold", "GBP "]


def py_prices(s):
    if s is None:
        return None
    found = re.findall(r"[0-9]{1,3}(?:,[0-9]{3})*", s)
    return " - ".join("US$" + a for a in found) if found else s


def test_prices_on_generated_text(spark):
    texts = _random_texts(random.Random(11), PRICE_PIECES, 1500, 8)
    assert _spark_values(spark, fx.normalize_prices, texts) == [py_prices(t) for t in texts]


def py_lots(s):
    if s is None:
        return None
    digits = "".join(ch for ch in s if "0" <= ch <= "9")
    return digits or None


def test_lots_on_generated_text(spark):
    texts = _random_texts(random.Random(12), list("Lot 12A-07/٣ b"), 1500)
    assert _spark_values(spark, fx.normalize_lots, texts) == [py_lots(t) for t in texts]


NUM = r"[0-9]+(?:[.,][0-9]+)?"
MEAS = re.compile(rf"{NUM}(?: *(?:x|×|by) *{NUM}){{1,2}} *(?:cm|mm|m)\b")


def py_size(s):
    if s is None:
        return None
    found = [m.group(0) for m in MEAS.finditer(s)]
    if not found:
        return None
    pieces = MEAS.split(s)
    if len(found) == 1:
        label = re.match(r"[^\w]*?([A-Za-z' .]*)", _from_first_alnum(pieces[0])).group(1)
    else:
        label = re.match(r"([A-Za-z' .]*)", pieces[len(found) - 1]).group(1)
    last = found[-1]
    nums = [n.replace(",", ".") for n in re.findall(NUM, last)]
    unit = re.search(r"(cm|mm|m)$", last).group(1)
    return (label + " x ".join(nums) + unit).strip(" ")


def _from_first_alnum(text):
    for i, ch in enumerate(text):
        if ch.isalpha() or ch.isdigit():
            return text[i:]
    return ""


def _random_sizes(rng, n):
    def number():
        return rng.choice(["1", "20", "3,5", "4.25", "007", "12,000", "5."])

    def separator():
        return rng.choice([" x ", "x", " × ", "×", " by ", "by", " X ", " b ", "  x  "])

    def measurement():
        count = rng.choice([1, 2, 2, 3, 3, 4])
        body = number() + "".join(separator() + number() for _ in range(count - 1))
        return body + rng.choice([" ", "", "  "]) + rng.choice(["cm", "mm", "m", "in", "CM", "cms", "m2", "cm."])

    out = []
    for _ in range(n):
        parts = []
        for _ in range(rng.choice([1, 1, 2, 3])):
            parts.append(rng.choice(["", "Sheet", "Sheet: ", "Image: ", "(framed) ", "O'Neil. ", "ø ", "12 ", "; ",
                                     " framed ", "Höhe "]))
            parts.append(measurement())
        out.append("".join(parts) + rng.choice(["", " ", "; approx.", " (each)"]))
    return out + [None]


def test_sizes_on_generated_text(spark):
    texts = _random_sizes(random.Random(13), 3000)
    assert _spark_values(spark, fx.extract_dimensions, texts) == [py_size(t) for t in texts]


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def py_single_date(t):
    t = t.rstrip(" ")
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,3}Z", t)
    if m:
        y, mo, d = m.group(1), m.group(2), m.group(3)
    else:
        m = re.fullmatch(r"([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4})", t)
        if m:
            d, mo, y = m.group(1), m.group(2), m.group(3)
        else:
            m = re.fullmatch(r"([A-Za-z]{3}) ([0-9]{2}), ([0-9]{4})", t)
            if not m:
                return None
            mo, d, y = m.group(1), m.group(2), m.group(3)
        if mo.lower() not in MONTHS:
            return None
        mo = str(MONTHS.index(mo.lower()) + 1)
    try:
        return dt.date(int(y), int(mo), int(d)) if y != "0000" else None
    except ValueError:
        return None


def py_resolve(s):
    if s is None:
        return None
    parts = s.split(" - ")
    first = parts[0]
    second = parts[1] if len(parts) > 1 and parts[1].rstrip(" ") != "" else None
    d1 = py_single_date(first)
    d2 = py_single_date(second) if second is not None else None
    if d1 is None or (second is not None and d2 is None):
        return None
    return d2 or d1


def _random_dates(rng, n):
    out = []
    for _ in range(n):
        y = rng.choice(["2021", "2020", "1999", "2021", "0000", "202"])
        mo = rng.choice(["Mar", "mar", "MAR", "Feb", "feb", "Sept", "xyz"])
        d = rng.choice(["05", "29", "12", "30", "31", "5", "00"])
        one = rng.choice([
            f"{d} {mo} {y}", f"{mo} {d}, {y}", f"{y}-{rng.choice(['03', '02', '13'])}-{d}T{rng.choice(['23', '24', '00'])}:30:00.{rng.choice(['0', '000', '0000', ''])}Z",
            f"{y}-03-{d}", "soon", ""])
        text = one
        if rng.random() < 0.4:
            text = f"{one} - {rng.choice([one, f'{d} {mo} {y}', '', ' ', 'TBA'])}"
        if rng.random() < 0.2:
            text += rng.choice([" ", "  ", " - ", " - x - y"])
        if rng.random() < 0.1:
            text = " " + text
        out.append(text)
    return out + [None]


def test_sale_dates_on_generated_text(spark):
    texts = _random_dates(random.Random(14), 2000)
    assert _spark_values(spark, fx.resolve_sale_date, texts) == [py_resolve(t) for t in texts]
    assert _spark_values(spark, fx.sale_date_range_rejected, texts) == [
        t is not None and py_resolve(t) is None for t in texts]


TOKEN_TEXTS = ["North House", "north  house, London", "Óbuda-Hall 2", "ÓBUDA hall", "&", "", None, "St. Ives' Rooms",
               "rooms", "ives st"]


def py_tokens(s):
    return set() if s is None else {t.lower() for t in re.findall(r"[^\W_]+", s)}


def test_contains_all_on_all_text_pairs(spark):
    pairs = [(a, b) for a in TOKEN_TEXTS for b in TOKEN_TEXTS]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    got = [r[0] for r in df.orderBy("i").select(fx.contains_all(fx.tokens("a"), fx.tokens("b"))).collect()]
    want = [(not py_tokens(a)) if not py_tokens(b) else py_tokens(b) <= py_tokens(a) for a, b in pairs]
    assert got == want


@pytest.mark.parametrize("counts", [[1, 2, 3], [4096, 4097, 1], [10_000]])
def test_expand_counts_repeats_rows_exactly(spark, counts):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "i int, n long")
    got = {r["i"]: r["count"] for r in expand_counts(df.withColumn("k", F.col("n")), "k").groupBy("i").count().collect()}
    assert got == dict(enumerate(counts))


def test_size_statement_agrees_with_the_job_on_generated_text(spark):
    import duckdb

    from gavel.plans import expected_sql

    texts = _random_sizes(random.Random(31), 2000) + ["50 x 70 cmø", "Sheet: 40 x 50 cm_", "1 x 2 m.", None]
    con = duckdb.connect()
    con.execute("CREATE TABLE sizes (i INTEGER, v VARCHAR)")
    con.executemany("INSERT INTO sizes VALUES (?, ?)", list(enumerate(texts)))
    statement = [r[0] for r in con.execute(f"SELECT {expected_sql._size('v')} FROM sizes ORDER BY i").fetchall()]
    assert statement == _spark_values(spark, fx.extract_dimensions, texts)
