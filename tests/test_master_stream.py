"""The master kept by a stream equals one batch run, whatever the batches and wherever it stops."""

from __future__ import annotations

import os

import pytest

from compare import spark_rows
from gavel.plans import table_jobs


def test_one_batch(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    assert spark_rows(table_jobs.stream_feed_to_master(spark, tables)) == spark_rows(table_jobs.replay_safe_ingest(spark, tables))
