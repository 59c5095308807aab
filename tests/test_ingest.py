"""Ingest from hand-built messages: key filter, parsing, routing and both vendor mappings."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from gavel.operators import ingest
from gavel.schema import CANONICAL_COLUMNS, MESSAGE_SCHEMA

# Made-up auction records for the tests; artists, houses and ids are invented.
MUTUALART = {
    "record_source": "mutualart", "artfacts_artist_id": 101, "mutualart_artist_id": "m-7",
    "artist_name": "Ada Example", "artwork_title": "Blue\n Field", "artwork_date_created": "1998",
    "artwork_medium": "Oil on canvas", "artwork_size": "50 x 70 cm", "artwork_edition": "3/10",
    "estimate_price": "1,000 - 2,000 USD", "realized_price": "12,500 USD", "lot": "Lot 12A",
    "auction_venue": "North House", "sale_date": "05 mar 2021 - 07 mar 2021", "auction_sale": "Modern Art",
}
ARTSY = {
    "record_source": "artsy", "artfacts_artist_id": "101", "artsy_artist_id": "a-9",
    "artfacts_artist_name": "Ada Example", "title": "Blue Field", "created_year": "", "medium": None,
    "dimension": "19 7/10 × 27 3/5 in; 50 × 70 cm", "estimate_price": "US$1,000–US$2,000",
    "realized_price": "US$12,500", "lot_number": 12, "organization": "North House London",
    "sale_date": "2021-03-07T00:00:00.000Z", "sale_title": "Modern Art Evening Sale", "location": "London",
    "extra": {"nested": [1, 2]},
}


def _without(d, key):
    return {k: v for k, v in d.items() if k != key}


def _message(offset, key, payload):
    value = payload if isinstance(payload, (bytes, type(None))) else (
        payload.encode() if isinstance(payload, str) else json.dumps(payload).encode())
    k = key.encode() if isinstance(key, str) else key
    return (k, value, "auction-results", 0, offset, dt.datetime(2024, 3, 1, 0, 0, offset), 0)


MESSAGES = [
    (0, "artist-101", MUTUALART, "mutualart"),
    (1, "artist-101", ARTSY, "artsy"),
    (2, None, MUTUALART, None),                               # NULL key: dropped
    (3, "123", MUTUALART, None),                              # numeric key: dropped
    (4, "", MUTUALART, "mutualart"),                          # empty key: kept
    (5, "12\n", MUTUALART, "mutualart"),                      # trailing line feed: kept
    (6, "-5", ARTSY, "artsy"),
    (7, "artist-1", '{"record_source": "artsy"', "bad_json"),
    (8, "artist-1", None, "bad_json"),
    (9, "artist-1", b"\xff\xfe{}", "bad_json"),             # made-up corrupted bytes
    (10, "artist-1", "[1, 2]", "bad_json"),
    (11, "artist-1", {**ARTSY, "record_source": "Artsy"}, "unknown_source"),
    (12, "artist-1", {**ARTSY, "record_source": " artsy"}, "unknown_source"),
    (13, "artist-1", _without(ARTSY, "record_source"), "unknown_source"),
    (14, "artist-1", _without(ARTSY, "title"), "missing_field"),
    (15, "artist-1", {**ARTSY, "title": None}, "artsy"),      # present with null is fine
    (16, "artist-1", {**ARTSY, "artfacts_artist_id": "x"}, "bad_artist_id"),
    (17, "artist-1", {**ARTSY, "artfacts_artist_id": None}, "bad_artist_id"),
    (18, "artist-1", {**ARTSY, "artfacts_artist_id": 12.5}, "bad_artist_id"),
    (19, "artist-1", {**ARTSY, "artfacts_artist_id": 3000000000}, "bad_artist_id"),
    (20, "artist-1", {**ARTSY, "sale_date": "soon"}, "bad_date"),
    (21, "artist-1", {**ARTSY, "sale_date": "05 - 07 Mar 2021"}, "bad_date"),
    (22, "artist-1", {**ARTSY, "sale_date": None}, "artsy"),  # missing date is not a bad date
    (23, "artist-1", {**ARTSY, "record_source": "artsy\n"}, "artsy"),
    (24, "artist-1", {**MUTUALART, "title": 5, "sale_date": ""}, "mutualart"),
]


def _messages_df(spark):
    rows = [_message(o, k, p) for o, k, p, _ in MESSAGES]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_key_filter_and_routes(spark):
    routed = ingest.routed_messages(_messages_df(spark))
    got = {r.offset: r.route for r in routed.select("offset", "route").collect()}
    want = {o: r for o, _, _, r in MESSAGES if r is not None}
    assert got == want


def test_law_kept_equals_staged_plus_rejected(spark):
    routed = ingest.routed_messages(_messages_df(spark))
    staged = ingest.map_records(routed).count()
    rejected = ingest.rejected_messages(routed).count()
    kept = ingest.filter_keys(_messages_df(spark)).count()
    assert staged + rejected == kept == len(MESSAGES) - 2


def test_mutualart_mapping(spark):
    routed = ingest.routed_messages(_messages_df(spark))
    row = ingest.map_mutualart(routed.where(F.col("offset") == 0)).first().asDict()
    assert row == {
        "record_source": "mutualart", "artfacts_artist_id": 101, "source_artist_id": "m-7",
        "artfacts_artist_name": "Ada Example", "title": "Blue Field", "artwork_created_date": "1998",
        "medium": "Oil on canvas", "dimension": "50 x 70 cm", "edition": "3/10",
        "estimate_price": "US$1,000 - US$2,000", "realized_price": "US$12,500", "lot": "12",
        "auction_sale_organization": "North House", "sale_date": dt.date(2021, 3, 7), "category": None,
        "auction_sale_title": "Modern Art", "location": None, "converted_dimension": "50 x 70cm",
    }


def test_artsy_mapping_keeps_prices(spark):
    routed = ingest.routed_messages(_messages_df(spark))
    row = ingest.map_artsy(routed.where(F.col("offset") == 1)).first().asDict()
    assert row == {
        "record_source": "artsy", "artfacts_artist_id": 101, "source_artist_id": "a-9",
        "artfacts_artist_name": "Ada Example", "title": "Blue Field", "artwork_created_date": None,
        "medium": None, "dimension": "19 7/10 × 27 3/5 in; 50 × 70 cm", "edition": None,
        "estimate_price": "US$1,000–US$2,000", "realized_price": "US$12,500", "lot": "12",
        "auction_sale_organization": "North House London", "sale_date": dt.date(2021, 3, 7), "category": None,
        "auction_sale_title": "Modern Art Evening Sale", "location": "London", "converted_dimension": "50 x 70cm",
    }


def test_union_is_by_name_and_keeps_duplicates(spark):
    routed = ingest.routed_messages(_messages_df(spark))
    both = ingest.union_records(ingest.map_mutualart(routed), ingest.map_artsy(routed))
    assert both.columns == CANONICAL_COLUMNS
    assert both.count() == ingest.map_records(routed).count() == sum(
        1 for *_, r in MESSAGES if r in ("mutualart", "artsy"))


def test_rejects_carry_decoded_text(spark):
    routed = ingest.routed_messages(_messages_df(spark))
    rej = {r.offset: r for r in ingest.rejected_messages(routed).collect()}
    assert rej[9].value == "��{}" and rej[9].reason == "bad_json"
    assert rej[8].value is None


def test_extra_keys_are_ignored_and_empty_date_is_missing(spark):
    routed = ingest.routed_messages(_messages_df(spark))
    row = ingest.map_records(routed.where(F.col("offset") == 24)).first()
    assert row.title == "Blue Field" and row.sale_date is None


def test_empty_feed_gives_empty_canonical_table(spark):
    empty = spark.createDataFrame([], MESSAGE_SCHEMA)
    out = ingest.map_records(ingest.routed_messages(empty))
    assert out.columns == CANONICAL_COLUMNS and out.count() == 0
