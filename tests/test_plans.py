"""Physical plan checks: one JSON parse, no Python in the hot path, no all-pairs joins, pruned scans."""

from __future__ import annotations

import os
import re

import pytest

from gavel.operators import ingest, matching, merge
from gavel.plans import table_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
ALL_PAIRS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture()
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_feed_is_parsed_once_per_message(spark, tables):
    mapped = ingest.map_records(ingest.routed_messages(table_jobs.messages_of(spark, tables)))
    plan = plan_of(mapped)
    # One read of every message, and one behind a condition for numbers that need their own text.
    assert len(re.findall(r"from_json\(", plan)) == 2
    assert not any(n in plan for n in PYTHON_NODES)


@pytest.mark.parametrize("job", ["upsert_master", "match_records", "contains_all", "match_clusters",
                                 "incoming_self_matches", "upsert_change_summary", "match_key_group_sizes",
                                 "replay_safe_ingest", "latest_message_per_match_key", "out_of_order_messages"])
def test_no_python_and_no_all_pairs_join(spark, tables, job):
    plan = plan_of(getattr(table_jobs, job)(spark, tables))
    assert not any(n in plan for n in PYTHON_NODES + ALL_PAIRS_NODES), job


def test_signature_pass_reads_only_match_columns(spark, tables):
    mt = matching.Matcher(table_jobs.master_of(spark, tables), table_jobs.incoming_of(spark, tables))
    plan = plan_of(mt.master_sigs)
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all(set(re.findall(r"(\w+):", r)) == {
        "artfacts_artist_id", "lot", "sale_date", "auction_sale_organization", "auction_sale_title"} for r in read)


def test_signature_pass_aggregates_before_the_shuffle(spark, tables):
    mt = matching.Matcher(table_jobs.master_of(spark, tables), table_jobs.incoming_of(spark, tables))
    plan = plan_of(mt.master_sigs)
    # A partial aggregate sits below the exchange, so copies collapse map-side.
    assert re.search(r"Exchange[\s\S]*HashAggregate[\s\S]*Scan parquet", plan)
    assert plan.count("HashAggregate") >= 2


def test_partition_scan_window_is_bounded_by_blocks(spark, tables):
    plan = plan_of(table_jobs.out_of_order_messages(spark, tables))
    # Window arguments end with the partitioning keys and then the ordering.
    specs = re.findall(r"Arguments: \[[^\n]*windowspecdefinition[^\n]*\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert len(specs) == 2
    # Rows are scanned within blocks; only the per-block maxima are scanned per partition.
    by_row = [keys for keys, order in specs if "offset" in order]
    by_block = [keys for keys, order in specs if "_block" in order]
    assert by_row and all("_block" in keys for keys in by_row)
    assert by_block and all("_block" not in keys for keys in by_block)


def test_upsert_rows_are_not_compared_pair_by_pair(spark, tables):
    plan = plan_of(merge.upsert(table_jobs.master_of(spark, tables), table_jobs.incoming_of(spark, tables)))
    # The fuzzy test runs only in the signature join, which is keyed on the probe token.
    assert "probe" in plan


def test_self_match_sends_no_side_to_the_driver(spark, tables):
    assert "Broadcast" not in plan_of(table_jobs.incoming_self_matches(spark, tables))


def test_signature_join_broadcasts_no_side(spark, tables):
    mt = matching.Matcher(table_jobs.master_of(spark, tables), table_jobs.incoming_of(spark, tables))
    assert "Broadcast" not in plan_of(mt.sig_pairs)


def test_price_questions_do_not_multiply_with_sales(spark, tables):
    # Each question meets one list of sales, so nothing is added up or ranked over pairs of both.
    assert "Window" not in plan_of(table_jobs.staged_price_check(spark, tables))


def test_reports_match_once(spark, tables):
    # The histogram reads its counts twice, from one exchange.
    assert plan_of(table_jobs.match_fanout_histogram(spark, tables)).count("Join Inner") == 2
    assert plan_of(table_jobs.upsert_change_summary(spark, tables)).count("Join Inner") == 1


def test_upsert_passes_over_the_batch_once(spark, tables):
    plan = plan_of(merge.upsert(table_jobs.master_of(spark, tables), table_jobs.incoming_of(spark, tables)))
    # Only untouched master rows need a join of their own; new batch rows come with the merged ones.
    assert len(re.findall(r"Join type: LeftAnti", plan)) == 1
