"""From raw topic messages to canonical auction records.

The steps, each a DataFrame → DataFrame function:

1. ``filter_keys``: decode key and value as UTF-8 text and drop messages whose key
   is NULL or only ASCII digits, before anything is parsed.
2. ``parse_messages``: parse the value as a flat JSON object into a map of text
   values, and clean it (missing values to NULL, line feeds removed).
3. ``route_sources``: pick the vendor mapping for each message, or the first
   reject reason that applies.
4. ``map_records``: map accepted messages of both vendors onto the 18 canonical
   columns in one projection, applying the price, lot, date and size jobs.

All of it is narrow (no shuffle) and built from Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.dates import parts_rejected, range_date_parts, resolve_parts
from gavel.functions.dimensions import extract_dimensions
from gavel.functions.lots import normalize_lots
from gavel.functions.payload import artist_id, clean_values, decode_utf8, is_numeric_key, parse_payload
from gavel.functions.prices import normalize_prices
from gavel.schema import CANONICAL_COLUMNS, CANONICAL_FIELDS, VENDOR_MAPPINGS, VENDOR_REQUIRED_KEYS, VENDORS

# Message columns carried along next to the parsed payload.
POSITION_COLUMNS = ["topic", "partition", "offset", "timestamp"]


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Messages with key and value decoded as text, plus topic, partition, offset, timestamp."""
    return messages.select(
        *POSITION_COLUMNS,
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def keep_message(key: Column) -> Column:
    """The key filter: keep a message unless its key is NULL or only ASCII digits."""
    return key.isNotNull() & ~is_numeric_key(key)


def filter_keys(messages: DataFrame) -> DataFrame:
    """Decoded messages that pass the key filter (replays kept), with their positions."""
    d = decoded_messages(messages)
    return d.where(keep_message(F.col("key")))


def computed_once(df: DataFrame, column: Column, name: str) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    The value is produced by a one-element generator. The optimizer neither
    merges a generator into the projections above it nor pushes filters on its
    output below it, so later projections and filters that refer to the column
    read it instead of repeating its (expensive) expression.
    """
    return df.select("*", F.explode(F.array(column)).alias(name))


def parse_messages(kept: DataFrame) -> DataFrame:
    """Add ``payload`` (the parsed JSON object, NULL if not one) and ``cleaned`` (its cleaned values)."""
    parsed = computed_once(kept, parse_payload("value"), "payload")
    return computed_once(parsed, clean_values("payload"), "cleaned")


def _field(name: str) -> Column:
    return F.try_element_at(F.col("cleaned"), F.lit(name))


def _has_all_keys(vendor: str) -> Column:
    required = F.array(*[F.lit(k) for k in VENDOR_REQUIRED_KEYS[vendor]])
    return F.size(F.array_except(required, F.map_keys("payload"))) == 0


# The payload key every vendor takes its sale date from.
SALE_DATE_KEY = "sale_date"


def route_column() -> Column:
    """The vendor name of a parsed message, or the first reject reason that applies.

    Reasons in order: ``bad_json`` (not a JSON object), ``unknown_source`` (source
    absent or not exactly a known vendor), ``missing_field`` (a required key of
    that vendor is absent; present with null is fine), ``bad_artist_id`` (not a
    32-bit integer text), ``bad_date`` (a present sale date that does not resolve).
    """
    source = _field("record_source")
    missing = F.lit(False)
    for vendor in VENDORS:
        missing = missing | ((source == F.lit(vendor)) & ~_has_all_keys(vendor))
    return (F.when(F.col("payload").isNull(), F.lit("bad_json"))
            .when(source.isNull() | ~source.isin(*VENDORS), F.lit("unknown_source"))
            .when(missing, F.lit("missing_field"))
            .when(artist_id(_field("artfacts_artist_id")).isNull(), F.lit("bad_artist_id"))
            .when(parts_rejected(_field(SALE_DATE_KEY), F.col("_date_parts")), F.lit("bad_date"))
            .otherwise(source))


def route_sources(parsed: DataFrame) -> DataFrame:
    """Add ``route``: the vendor mapping to apply, or the reject reason.

    The sale date is parsed once here (``_date_parts``) and reused by the mapping.
    """
    dated = computed_once(parsed, range_date_parts(_field(SALE_DATE_KEY)), "_date_parts")
    return computed_once(dated, route_column(), "route")


def routed_messages(messages: DataFrame) -> DataFrame:
    """Key-filtered, parsed and routed messages, with positions, decoded text and maps."""
    return route_sources(parse_messages(filter_keys(messages)))


_CLEANING = {
    None: lambda c: c,
    "prices": normalize_prices,
    "lot": normalize_lots,
    "date": lambda _c: resolve_parts(F.col("_date_parts")),
    "size": extract_dimensions,
    "int": artist_id,
}


def _canonical_column(name: str, dtype) -> Column:
    variants: dict[tuple, list[str]] = {}
    for vendor in VENDORS:
        variants.setdefault(VENDOR_MAPPINGS[vendor][name], []).append(vendor)
    branches = []
    for (key, cleaning), vendors in variants.items():
        expr = F.lit(None).cast(dtype) if key is None else _CLEANING[cleaning](_field(key)).cast(dtype)
        branches.append((vendors, expr))
    if len(branches) == 1:
        return branches[0][1].alias(name)
    out = None
    for vendors, expr in branches:
        cond = F.col("route").isin(*vendors)
        out = F.when(cond, expr) if out is None else out.when(cond, expr)
    return out.alias(name)


def canonical_columns() -> list[Column]:
    """The 18 canonical columns of an accepted message, for whichever vendor it is."""
    return [_canonical_column(n, t) for n, t in CANONICAL_FIELDS]


def map_records(routed: DataFrame, vendors: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Accepted messages (of ``vendors``, default all) mapped onto the canonical columns.

    ``keep`` lists message columns (such as partition and offset) to carry in
    front of the canonical ones.
    """
    accepted = routed.where(F.col("route").isin(*(vendors or VENDORS)))
    return accepted.select(*(keep or []), *canonical_columns())


def map_mutualart(routed: DataFrame) -> DataFrame:
    """Accepted mutualart messages in canonical form, prices rewritten as US$ text."""
    return map_records(routed, ["mutualart"])


def map_artsy(routed: DataFrame) -> DataFrame:
    """Accepted artsy messages in canonical form; prices stay as sent."""
    return map_records(routed, ["artsy"])


def union_records(*mapped: DataFrame) -> DataFrame:
    """Canonical rows of several mappings together, matched by column name."""
    out = None
    for df in mapped:
        df = df.select(*CANONICAL_COLUMNS)
        out = df if out is None else out.unionByName(df)
    return out


def outcomes(routed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One slim row per kept message holding everything both outputs of a run need.

    Accepted messages carry their canonical columns, rejected ones their decoded
    key and value; the parsed maps are dropped. A run keeps this projection in
    memory while it writes the staged batch and the rejects, instead of the
    parsed messages.
    """
    accepted = F.col("route").isin(*VENDORS)
    return routed.select(
        *(keep or []), F.col("partition").alias("_partition"), F.col("offset").alias("_offset"), "route",
        F.when(~accepted, F.col("key")).alias("_key"), F.when(~accepted, F.col("value")).alias("_value"),
        *canonical_columns())


def accepted_of(outcome: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The canonical rows of accepted messages from ``outcomes``."""
    return outcome.where(F.col("route").isin(*VENDORS)).select(*(keep or []), *CANONICAL_COLUMNS)


def rejected_of(outcome: DataFrame) -> DataFrame:
    """The reject rows (partition, offset, key, value, reason) from ``outcomes``."""
    return outcome.where(~F.col("route").isin(*VENDORS)).select(
        F.col("_partition").alias("partition"), F.col("_offset").alias("offset"),
        F.col("_key").alias("key"), F.col("_value").alias("value"), F.col("route").alias("reason"))


def rejected_messages(routed: DataFrame) -> DataFrame:
    """Kept messages with a reject reason: partition, offset, key, value (as text), reason."""
    return (routed.where(~F.col("route").isin(*VENDORS))
            .select("partition", "offset", "key", "value", F.col("route").alias("reason")))
