"""Tests that run the built-in jobs against their reference SQL and on empty tables."""

import pytest

from idloom.cli import all_jobs
from idloom.errors import NameLookupError
from idloom.jobs.sql import expected_sql, has_sql
from tests.support import (
    NAME_TABLES,
    assert_equals_sql,
    create_duckdb_views,
    write_tables,
)

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    assert_equals_sql(result_df, expected_sql(name), data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def test_every_reference_query_returns_rows_on_edge_case_tables(awkward_dir):
    with create_duckdb_views(awkward_dir) as connection:
        assert [
            name
            for name in JOBS_WITH_SQL
            if not connection.execute(expected_sql(name)).fetchall()
        ] == []


@pytest.mark.filterwarnings("ignore::idloom.errors.LoadSkipped")
@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if has_sql(name):
        assert_equals_sql(result_df, expected_sql(name), empty_dir)
    else:
        assert not any(any(row) for row in result_df.collect())


@pytest.mark.parametrize(
    "name", ["match_ids", "discrepancy_report", "link_history", "stream_feed_outcomes"]
)
def test_job_raises_on_duplicate_lookup_name(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, entity_types=[*NAME_TABLES["entity_types"], (3, "Marker")]
    )
    with pytest.raises(NameLookupError, match="2 rows named 'Marker'"):
        JOBS[name](spark, data_dir)
