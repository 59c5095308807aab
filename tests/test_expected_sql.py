"""Every job that has an expected-result statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows, spark_rows
from gavel.plans import expected_sql, table_jobs

STATEMENTS = expected_sql.all_statements()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_expected_statement(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    got = spark_rows(getattr(table_jobs, name)(spark, tables))
    want = duckdb_rows(tables, STATEMENTS[name])
    assert got == want, diff(got, want)
