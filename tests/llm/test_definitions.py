"""Test that queries expressible in SQL match their reference SQL definitions."""

import pytest

from shelfcover.definitions import definition
from shelfcover.llm import queries
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("query", [queries.backoff_scores, queries.exact_duplicates])
def test_query_matches_sql_definition(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir), run_sql(definition(query.__name__), sample_dir)
    )
