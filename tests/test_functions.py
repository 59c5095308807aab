"""Column functions on hand-written values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gavel import functions as fx


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {dtype}")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


PRICE_CASES = [
    ("12,500 USD", "US$12,500"),
    ("1,000 - 2,000 USD", "US$1,000 - US$2,000"),
    ("800-1,200", "US$800 - US$1,200"),
    ("€800", "US$800"),
    ("Not Sold", "Not Sold"),
    ("1500", "US$150 - US$0"),
    ("1,234.56", "US$1,234 - US$56"),
    ("US$1,000–US$2,000", "US$1,000 - US$2,000"),
    ("", ""),
    (None, None),
]


def test_normalize_prices(spark):
    assert _apply(spark, fx.normalize_prices, [c for c, _ in PRICE_CASES]) == [e for _, e in PRICE_CASES]


LOT_CASES = [("Lot 12A", "12"), ("12-14", "1214"), ("007", "007"), ("n/a", None), (None, None), ("١٢", None)]


def test_normalize_lots(spark):
    assert _apply(spark, fx.normalize_lots, [c for c, _ in LOT_CASES]) == [e for _, e in LOT_CASES]


D = dt.date
RESOLVE_CASES = [
    ("2021-03-05T23:30:00.000Z", D(2021, 3, 5)),
    ("05 mar 2021", D(2021, 3, 5)),
    ("Mar 05, 2021", D(2021, 3, 5)),
    ("05 Mar 2021 ", D(2021, 3, 5)),
    ("05 Mar 2021 - ", D(2021, 3, 5)),
    ("05 Mar 2021 -   ", D(2021, 3, 5)),
    ("05 Mar 2021 - Mar 07, 2021", D(2021, 3, 7)),
    ("01 Mar 2021 - 02 Mar 2021 - 03 Mar 2021", D(2021, 3, 2)),
    ("05 - 07 Mar 2021", None),
    ("05 Mar 2021 - soon", None),
    ("2021-03-05", None),
    ("5 Mar 2021", None),
    ("05 March 2021", None),
    ("2021-03-05T23:30:00Z", None),
    ("05 MAR 2021", D(2021, 3, 5)),
    ("2021-03-05T23:30:00.0Z", D(2021, 3, 5)),
    ("2021-03-05T24:30:00.000Z", None),
    ("31 Feb 2021", None),
    ("29 Feb 2020", D(2020, 2, 29)),
    (" 05 Mar 2021", None),
    ("05  Mar 2021", None),
    ("00 Jan 0000", None),
]


def test_resolve_sale_date(spark):
    texts = [c for c, _ in RESOLVE_CASES] + [None]
    assert _apply(spark, fx.resolve_sale_date, texts) == [e for _, e in RESOLVE_CASES] + [None]
    rejected = _apply(spark, fx.sale_date_range_rejected, texts)
    assert rejected == [e is None for _, e in RESOLVE_CASES] + [False]


def test_parse_single_sale_date_rejects_ranges(spark):
    texts = ["05 Mar 2021 - 07 Mar 2021", "05 Mar 2021  ", "Mar 05, 2021", None]
    assert _apply(spark, fx.parse_sale_date, texts) == [None, D(2021, 3, 5), D(2021, 3, 5), None]
    assert _apply(spark, fx.sale_date_rejected, texts) == [True, False, False, False]


SIZE_CASES = [
    ("50 x 70 cm", "50 x 70cm"),
    ("50 by 70 cm", "50 x 70cm"),
    ("50,5×70,2×3 cm", "50.5 x 70.2 x 3cm"),
    ("19 7/10 × 27 3/5 in; 50 × 70 cm", "50 x 70cm"),
    ("1.2 x 2 m", "1.2 x 2m"),
    ("1,200 x 800 mm", "1.200 x 800mm"),
    ("Sheet 40 x 50 cm", "Sheet 40 x 50cm"),
    ("Sheet: 40 x 50 cm", "Sheet40 x 50cm"),
    ("Image: 20 x 30 cm; Sheet: 40 x 50 cm", "40 x 50cm"),
    ("20 x 30 cm framed 40 x 50 cm", "framed 40 x 50cm"),
    ("10 x 20 x 30 x 40 cm", "20 x 30 x 40cm"),
    ("20 x 30 in", None),
    ("Height 50 cm", None),
    ("50 X 70 CM", None),
    ("10 x 20 x 5 cm; 30 x 40 cm", "30 x 40cm"),
    ("50 by 70 by 10 cm", "50 x 70 x 10cm"),
    ("50 cm x 70 cm", None),
    ("50 x 70 cms", None),
    ("(Sheet) 40x50cm", "Sheet40 x 50cm"),
    ("50 x 70 cmø", None),
    (None, None),
]


def test_extract_dimensions(spark):
    assert _apply(spark, fx.extract_dimensions, [c for c, _ in SIZE_CASES]) == [e for _, e in SIZE_CASES]


def test_size_in_cm(spark):
    df = spark.createDataFrame([(v,) for v in ["Sheet40 x 50cm", "1.2 x 2m", "10 x 20 x 30cm", "1.200 x 800mm",
                                               "50 x 70 cm", "40 x 50cm framed", None]], "s string")
    h, w, d = fx.size_in_cm("s")
    got = [tuple(r) for r in df.select(h, w, d).collect()]
    assert got == [(40.0, 50.0, None), (120.0, 200.0, None), (10.0, 20.0, 30.0), (0.12, 80.0, None),
                   (None, None, None), (None, None, None), (None, None, None)]


def test_price_bounds(spark):
    df = spark.createDataFrame([(v,) for v in ["US$1,000 - US$2,000", "US$1,000–US$2,000", "US$12,500", "Not Sold",
                                               "1,000 USD", None, "US$1,234.56", "US$ on request"]], "s string")
    got = [tuple(r) for r in df.select(fx.price_low("s"), fx.price_high("s")).collect()]
    assert got == [(Decimal("1000.00"), Decimal("2000.00")), (Decimal("1000.00"), Decimal("2000.00")),
                   (Decimal("12500.00"), Decimal("12500.00")), (None, None), (None, None), (None, None),
                   (Decimal("1234.56"), Decimal("1234.56")), (None, None)]


def test_tokens_and_contains_all(spark):
    rows = [("North House London", "north house", True),
            ("North House", "North House London", False),
            ("North House", None, False),
            (None, None, True),
            ("", "&", True),
            ("Café-Nord 2", "café nord", True),
            ("Café-Nord 2", "cafe nord", False),
            ("A.B. Rossi & Co", "rossi, a b", True)]
    df = spark.createDataFrame(rows, "a string, b string, want boolean")
    got = df.select(fx.contains_all(fx.tokens("a"), fx.tokens("b")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]
    keys = df.select(fx.token_key(fx.tokens("a"))).collect()
    assert keys[0][0] == "house london north"
    assert keys[3][0] == ""


def test_probe_token_is_one_of_the_tokens(spark):
    df = spark.createDataFrame([("Velbrook & Anse New York",), ("",), ("ab cd",)], "s string")
    got = [r[0] for r in df.select(fx.probe_token(fx.tokens("s"))).collect()]
    assert got == ["velbrook", "", "ab"]


def test_missing_to_null(spark):
    assert _apply(spark, fx.missing_to_null, [None, "", "null", "NULL", " null", "x"]) == [
        None, None, None, "NULL", " null", "x"]


def test_artist_id(spark):
    texts = ["1012", "-5", "x", "", "12.5", "2147483647", "2147483648", "-2147483648", " 12", "+3", "007", None]
    assert _apply(spark, fx.artist_id, texts) == [
        1012, -5, None, None, None, 2147483647, None, -2147483648, None, None, 7, None]


def test_numeric_key(spark):
    keys = ["rec-1", "-5", "", "12\n", "123", "١٢٣", " 12", None]
    assert _apply(spark, fx.is_numeric_key, keys) == [False, False, False, False, True, False, False, None]


def test_decode_utf8_replaces_each_invalid_byte(spark):
    # The invalid bytes are made up for the test.
    values = [b"ok", b"\xff\xfe{}", b"", None, "é".encode()]
    assert _apply(spark, fx.decode_utf8, values, "binary") == ["ok", "��{}", "", None, "é"]


def test_parse_payload(spark):
    # Payloads made up for the test, truncated and corrupted ones included.
    texts = ['{"a": 1012, "b": "x\\ny", "c": null, "d": true, "e": [1, {"x": "y"}], "f": {"k": 1}, "A ": ""}',
             '{"a": 1', "[1, 2]", '"text"', "5", "", None, "��{}"]
    got = _apply(spark, fx.parse_payload, texts)
    assert got[0] == {"a": "1012", "b": "x\ny", "c": None, "d": "true", "e": '[1,{"x":"y"}]', "f": '{"k":1}',
                      "A ": ""}
    assert got[1:] == [None] * 7


def test_clean_values(spark):
    df = spark.createDataFrame([({"a": None, "b": "", "c": "null", "d": "Null", "e": "x\ny\r\n", "f": "\n"},)],
                               "m map<string,string>")
    got = df.select(fx.clean_values("m")).first()[0]
    assert got == {"a": None, "b": None, "c": None, "d": "Null", "e": "xy\r", "f": ""}


@pytest.mark.parametrize("text", ["20 x 30 cm", "Sheet: 1,5 x 2 m"])
def test_extracted_size_reads_back_in_cm(spark, text):
    df = spark.createDataFrame([(text,)], "s string").select(fx.extract_dimensions("s").alias("c"))
    h, w, _ = fx.size_in_cm("c")
    assert all(v is not None for v in df.select(h, w).first())


def test_decode_utf8_replaces_each_byte_of_a_cut_off_sequence(spark):
    # Deliberately malformed byte strings, made up for the test.
    cases = [b"\xe2\x82A", b"\xf0\x9f\x98", b"\xf0\x9f\x98\x80", b"\xc0\xaf", b"\xed\xa0\x80", b"a\x80b",
             b"\xf4\x90\x80\x80", b"\xe0\x80\xaf"]
    bad = "\ufffd"
    assert _apply(spark, fx.decode_utf8, cases, "binary") == [
        2 * bad + "A", 3 * bad, "\U0001f600", 2 * bad, 3 * bad, f"a{bad}b", 4 * bad, 3 * bad]


def test_parse_payload_keeps_numbers_as_written(spark):
    text = '{"a": 12.50, "b": "12.50", "c": [1.5], "d": 1e3, "e": -0, "f": "say \\"1.50\\"", "g": 7}'
    assert _apply(spark, fx.parse_payload, [text]) == [
        {"a": "12.50", "b": "12.50", "c": "[1.5]", "d": "1e3", "e": "-0", "f": 'say "1.50"', "g": "7"}]


def test_parse_payload_accepts_only_one_valid_object(spark):
    # Texts that lenient readers accept, made up for the test.
    texts = ['{"a": 1} trailing', "{'a': 1}", '{"a": NaN}', '{"a": 1},{"b": 2}', ' {"a": 1}\n']
    assert _apply(spark, fx.parse_payload, texts) == [None, None, None, None, {"a": "1"}]


def test_sizes_may_have_a_line_feed_in_the_label(spark):
    frame = spark.createDataFrame([("Sheet\n40 x 50cm",)], "t string")
    assert tuple(frame.select(*fx.size_in_cm("t")).first()) == (40.0, 50.0, None)
    assert _apply(spark, fx.extract_dimensions, ["50 x 70 cmø", "50 x 70 cm"]) == [None, "50 x 70cm"]


def test_a_time_inside_a_text_is_not_a_special_number(spark):
    from gavel.functions.payload import SPECIAL_NUMBER

    texts = {'{"sale_date":"2021-03-05T10:00:00.000Z"}': False, '{"a": "x, 0.5 : 0"}': False, '{"a": 1.50}': True, '{"a" : -0}': True, '{"a":2e5}': True, '{"a":12}': False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text", f"text rlike r'{SPECIAL_NUMBER}' AS special").collect()
    assert dict(map(tuple, rows)) == texts
