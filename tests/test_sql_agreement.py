"""Tests that queries return the same results as their SQL equivalents."""

import pytest

from fleetcensus.plans import discover_queries, sql
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]


def assert_matches_sql(actual, folder, query_name):
    expected = run_sql(folder, sql.build_statement(query_name))
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name",
    [
        "approx_age_quantiles",
        "changed_files",
        "cohort_retention",
        "maker_share_trend",
        "model_net_additions",
        "raw_to_state_profile",
        "snapshot_diff",
        "unclassified_backlog",
    ],
)
def test_large_table_plans_match_sql_results(spark, awkward_tables, as_if_large, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_tables).toArrow(), awkward_tables, name
    )
