"""Jobs over a folder of auction tables, one function per job.

Every function takes a SparkSession and the folder that holds the tables as
Parquet (``auction_messages``, ``merged_auction_record``,
``incoming_auction_record``, ``ingest_offsets``) and returns a DataFrame. Jobs
that write (staging, master snapshots, reject tables) write into a new folder
under the session's shared checkpoint folder and return what they read back.

Tables:

* ``auction_messages`` — the topic, one row per message in the message-source
  layout (key and value bytes, topic, partition, offset, timestamp, timestampType);
* ``merged_auction_record`` — the master as the legacy loader left it (all text,
  ``null`` text for missing values);
* ``incoming_auction_record`` — a staged batch in the same legacy form;
* ``ingest_offsets`` — offsets committed by a consumer, one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import functions as fx
from gavel.operators import clusters, dedupe, ingest, market, matching, merge, reports, sales_history, spelling, topic_stats, versions
from gavel.plans import pipeline
from gavel.schema import CANONICAL_COLUMNS, VENDORS
from gavel.session import work_dir
from gavel.sources.snapshots import SnapshotTable
from gavel.sources import tables as record_tables
from gavel.sources.tables import export_with_markers, read_legacy_table
from gavel.sources.topic import decode_messages as decode_message_columns
from gavel.sources.topic import read_topic_dump
from gavel.sources.warehouse import warehouse_query_scan as run_warehouse_query
from gavel.streaming.master_stream import start_master_stream
from gavel.streaming.staging_stream import read_message_files_stream, staged_rows, start_staging_stream


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def messages_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_dump(spark, table_path(tables_dir, "auction_messages"))


def master_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master, typed (real NULLs, integer id, date column)."""
    return read_legacy_table(spark, table_path(tables_dir, "merged_auction_record"))


def incoming_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged batch, typed."""
    return read_legacy_table(spark, table_path(tables_dir, "incoming_auction_record"))


def offsets_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "ingest_offsets"))


def _routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.routed_messages(messages_of(spark, tables_dir))


def _vendor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept messages whose payload is an object with a known record_source (any route)."""
    routed = _routed(spark, tables_dir)
    source = F.try_element_at(F.col("cleaned"), F.lit("record_source"))
    return routed.where(F.col("payload").isNotNull() & source.isin(*VENDORS)).withColumn("_source", source)


def _field(name: str) -> Column:
    return F.try_element_at(F.col("cleaned"), F.lit(name))


def _by_vendor(keys: dict[str, str]) -> Column:
    out = None
    for vendor, key in keys.items():
        out = F.when(F.col("_source") == vendor, _field(key)) if out is None else out.when(
            F.col("_source") == vendor, _field(key))
    return out


# ---------------------------------------------------------------- the topic

def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topic, raw, with the message-source schema."""
    return messages_of(spark, tables_dir)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value of every message as UTF-8 text."""
    return decode_message_columns(messages_of(spark, tables_dir))


def filter_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose key is neither NULL nor all ASCII digits."""
    return ingest.filter_keys(messages_of(spark, tables_dir)).select("partition", "offset", "key", "value")


def parse_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept message's JSON object as a map of top-level keys to value text."""
    kept = ingest.filter_keys(messages_of(spark, tables_dir))
    return ingest.parse_messages(kept).select("partition", "offset", "payload")


def clean_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed payloads with missing values as NULL and line feeds removed."""
    kept = ingest.filter_keys(messages_of(spark, tables_dir))
    return ingest.parse_messages(kept).where(F.col("payload").isNotNull()).select("partition", "offset", "cleaned")


def route_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor mapping or reject reason of each kept message."""
    return _routed(spark, tables_dir).select("partition", "offset", "route")


def normalize_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate and realized prices of vendor messages rewritten as US$ text."""
    v = _vendor_messages(spark, tables_dir)
    return v.select("partition", "offset",
                    fx.normalize_prices(_field("estimate_price")).alias("estimate_price"),
                    fx.normalize_prices(_field("realized_price")).alias("realized_price"))


def normalize_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot labels of vendor messages reduced to their digits."""
    v = _vendor_messages(spark, tables_dir)
    return v.select("partition", "offset",
                    fx.normalize_lots(_by_vendor({"mutualart": "lot", "artsy": "lot_number"})).alias("lot"))


def parse_sale_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single sale-date texts of vendor messages parsed, with a rejected flag."""
    v = _vendor_messages(spark, tables_dir)
    d = _field("sale_date")
    return v.select("partition", "offset", fx.parse_sale_date(d).alias("sale_date"),
                    fx.sale_date_rejected(d).alias("rejected"))


def resolve_date_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale dates and ranges of vendor messages resolved to the last day, with a rejected flag."""
    v = _vendor_messages(spark, tables_dir)
    d = _field("sale_date")
    return v.select("partition", "offset", fx.resolve_sale_date(d).alias("sale_date"),
                    fx.sale_date_range_rejected(d).alias("rejected"))


def extract_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric size text of vendor messages."""
    v = _vendor_messages(spark, tables_dir)
    return v.select("partition", "offset", fx.extract_dimensions(
        _by_vendor({"mutualart": "artwork_size", "artsy": "dimension"})).alias("converted_dimension"))


def map_mutualart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted mutualart messages in canonical form."""
    return ingest.map_mutualart(_routed(spark, tables_dir))


def map_artsy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted artsy messages in canonical form."""
    return ingest.map_artsy(_routed(spark, tables_dir))


def union_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages of both vendors in canonical form, mapped in one pass."""
    return ingest.map_records(_routed(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """A sample of at most ``n`` mapped rows for a human check."""
    return ingest.map_records(_routed(spark, tables_dir)).limit(n)


def vendor_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each vendor's required keys are absent, present but missing, or filled."""
    kept = ingest.filter_keys(messages_of(spark, tables_dir))
    return reports.vendor_field_coverage(ingest.parse_messages(kept))


def latest_message_per_match_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest accepted message per record identity."""
    return dedupe.latest_message_per_match_key(_routed(spark, tables_dir))


def record_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each record that the feed sent, and from when to when it was valid."""
    return versions.record_versions(_routed(spark, tables_dir))


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-partition message counts, offset and time ranges, NULL keys and values."""
    return topic_stats.partition_offset_summary(messages_of(spark, tables_dir))


def consumer_lag_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far committed offsets lag behind the topic, per partition."""
    return topic_stats.consumer_lag_by_partition(messages_of(spark, tables_dir), offsets_of(spark, tables_dir))


def out_of_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped earlier than a message before them in their partition."""
    return topic_stats.out_of_order_messages(messages_of(spark, tables_dir))


def message_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sent more than once with the same key and value bytes."""
    return topic_stats.message_replays(messages_of(spark, tables_dir))


# ---------------------------------------------------------------- master and batch

def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged batch typed: canonical names, order, types and real NULLs."""
    return record_tables.conform_schema(spark.read.parquet(table_path(tables_dir, "incoming_auction_record")))


def numeric_price_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master prices as numeric US$ low, high and realized amounts."""
    m = master_of(spark, tables_dir)
    return m.select("record_source", "artfacts_artist_id", "lot", "sale_date", "estimate_price", "realized_price",
                    fx.price_low("estimate_price").alias("estimate_low_usd"),
                    fx.price_high("estimate_price").alias("estimate_high_usd"),
                    fx.price_low("realized_price").alias("realized_usd"))


def _past_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_legacy_table(spark, table_path(tables_dir, "past_auction_record"))


def _house_names_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "house_names"))


def canonical_house_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every house spelling in use with its curated house and city."""
    used = [t(spark, tables_dir).select(F.col("auction_sale_organization").alias("organization"))
            for t in (master_of, incoming_of, _past_of)]
    return sales_history.canonical_house_names(used[0].unionByName(used[1]).unionByName(used[2]), _house_names_of(spark, tables_dir))


def lot_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale of each artwork, in the master and before it."""
    records = master_of(spark, tables_dir).unionByName(_past_of(spark, tables_dir))
    return sales_history.lot_price_history(records, _house_names_of(spark, tables_dir))


def repeat_sale_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A yearly price index from artworks sold more than once."""
    return sales_history.repeat_sale_price_index(lot_price_history(spark, tables_dir))


def _all_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master and the results before it."""
    return master_of(spark, tables_dir).unionByName(_past_of(spark, tables_dir))


def previous_sale_of_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest earlier sale of each staged lot's artwork, and what it gained or lost since."""
    return sales_history.previous_sales(incoming_of(spark, tables_dir), lot_price_history(spark, tables_dir))


def staged_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged price beside the median of the artist's sales in the same medium in the five years before."""
    return market.staged_price_check(incoming_of(spark, tables_dir), _all_sales(spark, tables_dir))


def misspelled_house_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House spellings without a curated house that are within two edits of a curated spelling."""
    return spelling.misspelled_house_names(canonical_house_names(spark, tables_dir), _house_names_of(spark, tables_dir))


def market_totals_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and prices by artist, house and year with every subtotal."""
    return market.market_totals_by_level(_all_sales(spark, tables_dir), _house_names_of(spark, tables_dir))


def sale_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each house's auction weeks with their results."""
    return market.sale_sessions(_all_sales(spark, tables_dir), _house_names_of(spark, tables_dir))


def mergeable_price_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling one-year price percentiles per month, read from stored monthly summaries alone."""
    stored = SnapshotTable(spark, f"{work_dir(spark, 'price-sketches')}/months")
    stored.write_snapshot(market.monthly_price_sketches(_all_sales(spark, tables_dir)))
    return market.rolling_year_percentiles(stored.read())


def dimensions_in_cm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master size texts as numeric height, width and depth in centimetres."""
    m = master_of(spark, tables_dir)
    h, w, d = fx.size_in_cm("converted_dimension")
    return m.select("converted_dimension", h.alias("height_cm"), w.alias("width_cm"), d.alias("depth_cm"))


def contains_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fuzzy house and sale-title test on every pair sharing the equality keys."""
    return matching.contains_all_pairs(master_of(spark, tables_dir), incoming_of(spark, tables_dir))


def match_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matching (master row, incoming row) pair."""
    return matching.match_records(master_of(spark, tables_dir), incoming_of(spark, tables_dir))


def delete_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows no incoming row matches."""
    return matching.delete_matched(master_of(spark, tables_dir), incoming_of(spark, tables_dir))


def new_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming rows no master row matches."""
    return matching.new_records(master_of(spark, tables_dir), incoming_of(spark, tables_dir))


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.Matcher(master_of(spark, tables_dir), incoming_of(spark, tables_dir)).pairs()


def merge_preferred_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven descriptive columns of each matching pair, merged."""
    return merge.merge_pairs(_pairs(spark, tables_dir), merge.PREFERRED_SOURCE_COLUMNS)


def merge_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_source and source_artist_id of each matching pair."""
    return merge.merge_pairs(_pairs(spark, tables_dir), merge.PROVENANCE_COLUMNS)


def merge_first_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edition of each matching pair."""
    return merge.merge_pairs(_pairs(spark, tables_dir), merge.FIRST_NON_NULL_COLUMNS)


def merge_keep_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The equality keys and category of each matching pair, from the master."""
    return merge.merge_pairs(_pairs(spark, tables_dir), merge.KEEP_MASTER_COLUMNS)


def upsert_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new master after upserting the staged batch."""
    return merge.upsert(master_of(spark, tables_dir), incoming_of(spark, tables_dir))


def export_master_with_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upserted master in the legacy text form."""
    return export_with_markers(upsert_master(spark, tables_dir))


def match_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct master rows with the size of their match cluster."""
    return clusters.match_clusters(master_of(spark, tables_dir))


def upsert_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts describing an upsert of the staged batch."""
    return reports.upsert_change_summary(master_of(spark, tables_dir), incoming_of(spark, tables_dir))


def match_fanout_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows match 0, 1, 2, ... rows on the other side."""
    return reports.match_fanout_histogram(master_of(spark, tables_dir), incoming_of(spark, tables_dir))


def match_key_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate group sizes of the match per equality key."""
    return reports.match_key_group_sizes(master_of(spark, tables_dir), incoming_of(spark, tables_dir))


def match_source_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching pairs by master and incoming vendor."""
    return reports.match_source_pair_counts(master_of(spark, tables_dir), incoming_of(spark, tables_dir))


def dedupe_master_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct master rows with their number of copies."""
    return dedupe.dedupe_rows(master_of(spark, tables_dir))


def master_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the upsert adds to or removes from the master."""
    old = master_of(spark, tables_dir)
    return reports.master_snapshot_diff(old, merge.upsert(old, incoming_of(spark, tables_dir)))


def incoming_self_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch rows that match other rows of the same batch."""
    return reports.incoming_self_matches(incoming_of(spark, tables_dir))


def artist_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist ids with more than one name in the master."""
    return reports.artist_name_conflicts(master_of(spark, tables_dir))


def organization_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House spellings the fuzzy match treats alike."""
    return reports.organization_variants(master_of(spark, tables_dir), incoming_of(spark, tables_dir))


def approx_distinct_artists_per_house(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct artists per house."""
    return reports.approx_distinct_artists_per_house(master_of(spark, tables_dir))


def approx_realized_price_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile realized US$ prices per sale year."""
    return reports.approx_realized_price_percentiles(master_of(spark, tables_dir))


def artist_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist: lots, sold lots, total realized US$ and sale date range in the master."""
    return reports.artist_market_summary(master_of(spark, tables_dir))


def estimate_accuracy_by_house(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per house and sale year: sold share and how realized prices sit against estimates."""
    return reports.estimate_accuracy_by_house(master_of(spark, tables_dir))


def warehouse_query_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the new-records statement as query text on the session catalog and load the result.

    The typed master and batch are registered as temporary views; the same text
    can be sent to a JDBC warehouse with ``gavel.sources.warehouse_query_scan``.
    """
    master_of(spark, tables_dir).createOrReplaceTempView("gavel_master")
    incoming_of(spark, tables_dir).createOrReplaceTempView("gavel_incoming")
    return run_warehouse_query(spark, NEW_RECORDS_QUERY)


# Incoming rows with no matching master row, as one SQL statement over the typed
# master and batch views.
NEW_RECORDS_QUERY = """
SELECT i.*
FROM gavel_incoming AS i
WHERE NOT EXISTS (
  SELECT 1 FROM gavel_master AS m
  WHERE m.artfacts_artist_id = i.artfacts_artist_id
    AND m.lot <=> i.lot
    AND m.sale_date <=> i.sale_date
    AND CASE WHEN size(regexp_extract_all(coalesce(i.auction_sale_organization, ''), '[\\\\p{L}\\\\p{N}]+', 0)) = 0
             THEN size(regexp_extract_all(coalesce(m.auction_sale_organization, ''), '[\\\\p{L}\\\\p{N}]+', 0)) = 0
             ELSE size(array_except(
                    transform(regexp_extract_all(coalesce(i.auction_sale_organization, ''), '[\\\\p{L}\\\\p{N}]+', 0), t -> lower(t)),
                    transform(regexp_extract_all(coalesce(m.auction_sale_organization, ''), '[\\\\p{L}\\\\p{N}]+', 0), t -> lower(t)))) = 0
        END
    AND CASE WHEN size(regexp_extract_all(coalesce(i.auction_sale_title, ''), '[\\\\p{L}\\\\p{N}]+', 0)) = 0
             THEN size(regexp_extract_all(coalesce(m.auction_sale_title, ''), '[\\\\p{L}\\\\p{N}]+', 0)) = 0
             ELSE size(array_except(
                    transform(regexp_extract_all(coalesce(i.auction_sale_title, ''), '[\\\\p{L}\\\\p{N}]+', 0), t -> lower(t)),
                    transform(regexp_extract_all(coalesce(m.auction_sale_title, ''), '[\\\\p{L}\\\\p{N}]+', 0), t -> lower(t)))) = 0
        END
)
"""


# ---------------------------------------------------------------- jobs that write

def _tables(spark: SparkSession, name: str) -> dict[str, SnapshotTable]:
    root = work_dir(spark, name)
    return {t: SnapshotTable(spark, f"{root}/{t}") for t in ("master", "staging", "rejects", "offsets", "by_year")}


def _seed_master(spark: SparkSession, tables_dir: str, master_table: SnapshotTable) -> None:
    pipeline.migrate_legacy_master(spark.read.parquet(table_path(tables_dir, "merged_auction_record")), master_table)


def migrate_legacy_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed legacy master as the first master snapshot and read it back."""
    t = _tables(spark, "migrate")
    _seed_master(spark, tables_dir, t["master"])
    return t["master"].read()


def ingest_feed_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the whole topic, replacing an earlier batch, and read the staging table back."""
    t = _tables(spark, "staging")
    t["staging"].replace(incoming_of(spark, tables_dir))
    version = pipeline.stage_batch(messages_of(spark, tables_dir), t["staging"], t["rejects"])
    return t["staging"].read(version)


def ingest_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the topic without failing on bad messages and read back the reject table."""
    t = _tables(spark, "quarantine")
    pipeline.stage_batch(messages_of(spark, tables_dir), t["staging"], t["rejects"])
    return t["rejects"].read()


def refresh_master_from_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the staged batch into the master snapshot and read the new master back."""
    t = _tables(spark, "refresh")
    _seed_master(spark, tables_dir, t["master"])
    pipeline.refresh_master(t["master"], incoming_of(spark, tables_dir))
    return t["master"].read()


def ingest_feed_to_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run from topic to new master; returns the new master."""
    t = _tables(spark, "ingest")
    _seed_master(spark, tables_dir, t["master"])
    pipeline.ingest_feed_to_master(messages_of(spark, tables_dir), t["master"], t["staging"], t["rejects"])
    return t["master"].read()


def ingest_feed_without_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first run ever: the whole topic becomes the first master; returns it."""
    t = _tables(spark, "first-ingest")
    pipeline.ingest_feed_to_master(messages_of(spark, tables_dir), t["master"], t["staging"], t["rejects"])
    return t["master"].read()


def preview_merged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged record of every matching pair, as it would replace its master row."""
    return merge.merge_pairs(matching.Matcher(master_of(spark, tables_dir), incoming_of(spark, tables_dir)).pairs())


def staging_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a staging table that holds an earlier batch with the typed batch; read it back."""
    t = _tables(spark, "stage-replace")
    t["staging"].replace(master_of(spark, tables_dir))
    t["staging"].replace(incoming_of(spark, tables_dir))
    return t["staging"].read()


def replace_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the master with matched rows replaced by merged rows as one snapshot; read it back."""
    t = _tables(spark, "replace")
    t["master"].write_snapshot(merge.replace_matching(master_of(spark, tables_dir), incoming_of(spark, tables_dir)))
    return t["master"].read()


def append_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the new batch rows to the replaced master; read the result back."""
    t = _tables(spark, "append")
    pipeline.append_records(t["master"], incoming_of(spark, tables_dir), master_of(spark, tables_dir))
    return t["master"].read()


def write_master_by_sale_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the upserted master with one folder per sale year; read it back."""
    t = _tables(spark, "by-year")
    pipeline.write_master_by_sale_year(upsert_master(spark, tables_dir), t["by_year"])
    return t["by_year"].read().select(*CANONICAL_COLUMNS, F.col("sale_year").cast("int"))


def resume_ingest_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart ingest from committed offsets; returns the staged slice with partition and offset."""
    t = _tables(spark, "resume")
    _seed_master(spark, tables_dir, t["master"])
    t["offsets"].write_snapshot(offsets_of(spark, tables_dir))
    version = pipeline.resume_ingest_from_offsets(messages_of(spark, tables_dir), t["offsets"], t["master"],
                                                  t["staging"], t["rejects"])
    return t["staging"].read(version)


def replay_safe_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the newest message per match key so replays add no rows; returns the new master."""
    t = _tables(spark, "replay-safe")
    _seed_master(spark, tables_dir, t["master"])
    pipeline.replay_safe_ingest(messages_of(spark, tables_dir), t["master"])
    return t["master"].read()


STAGES = ["messages", "key_dropped", "bad_json", "unknown_source", "missing_field", "bad_artist_id", "bad_date",
          "accepted_mutualart", "accepted_artsy", "master_before", "matched_pairs", "untouched_master",
          "new_records", "master_after"]


def ingest_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at every stage of one run, from messages to the new master.

    The feed is parsed and routed once (kept in memory while counted); the
    upsert counts come from signature pairs, without building row pairs.
    """
    from pyspark import StorageLevel

    messages = messages_of(spark, tables_dir)
    outcome = ingest.outcomes(ingest.routed_messages(messages)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r["route"]: r["n"] for r in outcome.groupBy("route").agg(F.count(F.lit(1)).alias("n")).collect()}
        total = messages.select("offset").count()
        summary = reports.upsert_change_summary(master_of(spark, tables_dir), ingest.accepted_of(outcome)).first()
    finally:
        outcome.unpersist()
    kept = sum(counts.values())
    values = {"messages": total, "key_dropped": total - kept,
              **{r: counts.get(r, 0) for r in ["bad_json", "unknown_source", "missing_field", "bad_artist_id",
                                                "bad_date"]},
              "accepted_mutualart": counts.get("mutualart", 0), "accepted_artsy": counts.get("artsy", 0),
              **{k: summary[k] for k in ["master_before", "matched_pairs", "untouched_master", "new_records",
                                         "master_after"]}}
    return spark.createDataFrame([(s_, int(values[s_])) for s_ in STAGES], "stage string, rows bigint")


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic dump as a file stream; the dump is one file or a folder of files."""
    # A stream takes the path of a single file only as a pattern.
    return read_message_files_stream(spark, table_path(tables_dir, "{auction_messages}"))


def stream_feed_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the topic as a stream until everything present is processed; read the staged rows back.

    The topic dump is read as a file stream; accepted rows with partition and
    offset and rejects go to two folders of one table, exactly once.
    """
    root = work_dir(spark, "stream")
    stream = _message_stream(spark, tables_dir)
    start_staging_stream(stream, f"{root}/staged", f"{root}/checkpoint").awaitTermination()
    return staged_rows(spark, f"{root}/staged")


def stream_feed_to_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the topic into the master as a stream until everything present is processed; returns the new master."""
    root = work_dir(spark, "master-stream")
    master_table = SnapshotTable(spark, f"{root}/master")
    _seed_master(spark, tables_dir, master_table)
    stream = _message_stream(spark, tables_dir)
    start_master_stream(stream, master_table, f"{root}/checkpoint").awaitTermination()
    return master_table.read()
