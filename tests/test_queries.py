"""Tests that run every query against its reference SQL, where defined, and on an empty archive."""

import pytest

from tests.compare import assert_matches_sql
from tickloom.queries.catalog import QUERIES, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
SINGLE_ROW_QUERIES = {"landing_progress", "layer_row_counts", "raw_to_forecast"}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, any_dir, name):
    assert_matches_sql(QUERIES[name](spark, any_dir), get_reference_sql(name), any_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == (name in SINGLE_ROW_QUERIES)
