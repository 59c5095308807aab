"""Snapshot tables, the ingest run, restarts from offsets, replays and streaming."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from gavel.operators import ingest
from gavel.plans import table_jobs
from gavel.schema import CANONICAL_COLUMNS


def rows(df, cols=None):
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_first_run_needs_no_master(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    assert rows(table_jobs.ingest_feed_without_master(spark, tables)) == rows(table_jobs.union_records(spark, tables))


def test_preview_and_untouched_rows_are_the_replaced_master(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    both = table_jobs.preview_merged_rows(spark, tables).unionByName(table_jobs.delete_matched(spark, tables))
    assert rows(both, CANONICAL_COLUMNS) == rows(table_jobs.replace_matching(spark, tables), CANONICAL_COLUMNS)


def test_streams_read_a_dump_of_several_files(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    table_jobs.messages_of(spark, tables).repartition(3).write.parquet(f"{scratch_dir}/auction_messages.parquet")
    table_jobs.master_of(spark, tables).write.parquet(f"{scratch_dir}/merged_auction_record.parquet")
    assert rows(table_jobs.stream_feed_to_staging(spark, scratch_dir)) == rows(table_jobs.stream_feed_to_staging(spark, tables))
    assert rows(table_jobs.stream_feed_to_master(spark, scratch_dir)) == rows(table_jobs.stream_feed_to_master(spark, tables))
