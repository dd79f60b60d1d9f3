"""Tests that each query with a SQL definition returns the same rows as that SQL."""

import pytest

from shelfcover.cli import discover_queries
from shelfcover.definitions import definition, find_sql_files
from shelfcover.operators.sizing import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from shelfcover.session import settings
from tests.compare import assert_same_rows, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_sql_files()]

# These settings trigger hot-key handling on just a few rows and disable broadcast joins.
LARGE_INPUT_SETTINGS = {
    TASK_ROWS_SETTING: 3,
    BROADCAST_BYTES_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
SIZE_DEPENDENT_QUERIES = [
    "silver_main",
    "clean_name_consumption",
    "abc_classes",
    "excess_rebalancing",
    "freezer_limited_orders",
    "restatement_changes",
]


@pytest.mark.parametrize("folder", ["sample_dir", "dirty_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(definition(name), data_dir)
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_hot_key_plan_matches_sql_definition(spark, dirty_dir, name):
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_same_rows(
            QUERIES[name](spark, dirty_dir), run_sql(definition(name), dirty_dir)
        )


@pytest.mark.parametrize("name", ["restatement_changes"])
def test_results_are_independent_of_session_time_zone_and_ansi_mode(
    spark, dirty_dir, name
):
    overrides = {
        "spark.sql.session.timeZone": "America/Denver",
        "spark.sql.ansi.enabled": False,
    }
    with settings(spark, overrides):
        assert_same_rows(
            QUERIES[name](spark, dirty_dir), run_sql(definition(name), dirty_dir)
        )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_query_without_sql_handles_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
