"""Tests that each job with a reference SQL statement returns the same result as that statement."""

import pytest

from rollbook.catalog import discover_jobs
from rollbook.statements import load_sql_statement
from tests.comparing import assert_matches_sql, connect_duckdb

SQL_JOBS = {
    name: job for name, job in discover_jobs().items() if load_sql_statement(job)
}


@pytest.fixture(scope="module")
def connection(rough):
    return connect_duckdb(rough)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(run, connection, name):
    result_df, _ = run(SQL_JOBS[name])
    assert_matches_sql(result_df, connection, load_sql_statement(SQL_JOBS[name]))
