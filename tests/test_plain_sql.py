"""Test that each named query with a plain SQL equivalent returns exactly the same results."""

import pytest

from shoptrail.plain_sql import get_sql_statements
from shoptrail.registry import discover_named_queries
from tests.compare import assert_matches_sql

QUERIES = discover_named_queries()
STATEMENTS = get_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, STATEMENTS[name])


@pytest.mark.parametrize(
    "name", ["nightly_reports", "stream_clean_ad_dashboard", "ad_click_trend"]
)
def test_published_metrics_match_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), sample_dir, STATEMENTS[name])
