"""The canonical auction-record table and the vendor formats that feed it.

Everything here is plain configuration: the canonical column list, the keys each
vendor format must carry, and which vendor key fills which canonical column.
The ingest and merge jobs are driven by these tables, so a new vendor format is a
new entry here rather than new code.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 canonical columns in their declared order, with their types.
CANONICAL_FIELDS: list[tuple[str, T.DataType]] = [
    ("record_source", T.StringType()),
    ("artfacts_artist_id", T.IntegerType()),
    ("source_artist_id", T.StringType()),
    ("artfacts_artist_name", T.StringType()),
    ("title", T.StringType()),
    ("artwork_created_date", T.StringType()),
    ("medium", T.StringType()),
    ("dimension", T.StringType()),
    ("edition", T.StringType()),
    ("estimate_price", T.StringType()),
    ("realized_price", T.StringType()),
    ("lot", T.StringType()),
    ("auction_sale_organization", T.StringType()),
    ("sale_date", T.DateType()),
    ("category", T.StringType()),
    ("auction_sale_title", T.StringType()),
    ("location", T.StringType()),
    ("converted_dimension", T.StringType()),
]

CANONICAL_COLUMNS: list[str] = [name for name, _ in CANONICAL_FIELDS]

CANONICAL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CANONICAL_FIELDS])

# Canonical text columns (everything except the artist id and the sale date).
TEXT_COLUMNS: list[str] = [n for n, t in CANONICAL_FIELDS if isinstance(t, T.StringType)]

# Columns that identify a record: equal artist id, lot and sale date (missing lot
# and missing date equal each other), plus the fuzzy house and sale-title test.
EQUALITY_KEYS: list[str] = ["artfacts_artist_id", "lot", "sale_date"]
NULL_SAFE_KEYS: list[str] = ["lot", "sale_date"]
FUZZY_COLUMNS: list[str] = ["auction_sale_organization", "auction_sale_title"]

# The record source whose master rows take precedence in a merge.
PREFERRED_SOURCE = "artsy"

# Required keys of each vendor format, in the order the formats list them.
MUTUALART_KEYS: list[str] = [
    "record_source", "artfacts_artist_id", "mutualart_artist_id", "artist_name",
    "artwork_title", "artwork_date_created", "artwork_medium", "artwork_size",
    "artwork_edition", "estimate_price", "realized_price", "lot", "auction_venue",
    "sale_date", "auction_sale",
]
ARTSY_KEYS: list[str] = [
    "record_source", "artfacts_artist_id", "artsy_artist_id", "artfacts_artist_name",
    "title", "created_year", "medium", "dimension", "estimate_price", "realized_price",
    "lot_number", "organization", "sale_date", "sale_title", "location",
]

# How each vendor key fills a canonical column. The cleaning step names the
# column job applied on the way: "prices" rewrites amounts as US$ text, "lot"
# keeps the digits, "date" resolves a sale date or range, "size" extracts the
# metric size text, "int" validates and casts the artist id. None means the
# canonical column stays missing for that vendor.
VENDOR_MAPPINGS: dict[str, dict[str, tuple[str | None, str | None]]] = {
    "mutualart": {
        "record_source": ("record_source", None),
        "artfacts_artist_id": ("artfacts_artist_id", "int"),
        "source_artist_id": ("mutualart_artist_id", None),
        "artfacts_artist_name": ("artist_name", None),
        "title": ("artwork_title", None),
        "artwork_created_date": ("artwork_date_created", None),
        "medium": ("artwork_medium", None),
        "dimension": ("artwork_size", None),
        "edition": ("artwork_edition", None),
        "estimate_price": ("estimate_price", "prices"),
        "realized_price": ("realized_price", "prices"),
        "lot": ("lot", "lot"),
        "auction_sale_organization": ("auction_venue", None),
        "sale_date": ("sale_date", "date"),
        "category": (None, None),
        "auction_sale_title": ("auction_sale", None),
        "location": (None, None),
        "converted_dimension": ("artwork_size", "size"),
    },
    "artsy": {
        "record_source": ("record_source", None),
        "artfacts_artist_id": ("artfacts_artist_id", "int"),
        "source_artist_id": ("artsy_artist_id", None),
        "artfacts_artist_name": ("artfacts_artist_name", None),
        "title": ("title", None),
        "artwork_created_date": ("created_year", None),
        "medium": ("medium", None),
        "dimension": ("dimension", None),
        "edition": (None, None),
        "estimate_price": ("estimate_price", None),
        "realized_price": ("realized_price", None),
        "lot": ("lot_number", "lot"),
        "auction_sale_organization": ("organization", None),
        "sale_date": ("sale_date", "date"),
        "category": (None, None),
        "auction_sale_title": ("sale_title", None),
        "location": ("location", None),
        "converted_dimension": ("dimension", "size"),
    },
}

VENDOR_REQUIRED_KEYS: dict[str, list[str]] = {
    "mutualart": MUTUALART_KEYS,
    "artsy": ARTSY_KEYS,
}

VENDORS: list[str] = list(VENDOR_MAPPINGS)

# Reject reasons, in the order they are tested; the first that applies wins.
REJECT_REASONS: list[str] = [
    "bad_json", "unknown_source", "missing_field", "bad_artist_id", "bad_date",
]

# Schema of a message topic read as a table (the Kafka source layout).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])
MESSAGE_COLUMNS: list[str] = [f.name for f in MESSAGE_SCHEMA.fields]
