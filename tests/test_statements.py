"""Check each job that has a reference SQL query against DuckDB's result for that query."""

import pytest

from tests.support import assert_results_equal, run_sql
from tripledger.crosscheck import has_statement, load_statement
from tripledger.jobs import JOBS

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]
# Expected row counts on empty input for jobs without reference SQL (0 if not listed).
EMPTY_INPUT_ROW_COUNTS = {
    "describe_silver_table": 9,
    "describe_silver_storage": 1,
    "approx_active_riders_and_routes": 1,
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_results_equal(
        JOBS[name](spark, sample_dir), run_sql(load_statement(name), sample_dir)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_results_equal(
        JOBS[name](spark, awkward_dir), run_sql(load_statement(name), awkward_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_results_equal(
        JOBS[name](spark, empty_dir), run_sql(load_statement(name), empty_dir)
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_sql_runs_on_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
