"""Check that every query with a reference SQL statement returns the same rows as that SQL."""

import pytest

from airside.operators.lookup import BROADCAST_SETTING, ROWS_PER_SALT_SETTING
from airside.queries.catalog import named_queries
from airside.queries.sql import has_statement, build_statement
from tests.compare import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name in named_queries() if has_statement(name)]


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(build_statement(name), data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "flights_star",
        "unmatched_flight_keys",
        "codeshare_groups",
        "delay_feature_table",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, odd_data, settings, name
):
    settings({BROADCAST_SETTING: "0", ROWS_PER_SALT_SETTING: "5"})

    assert_same_rows(
        named_queries()[name](spark, odd_data), run_sql(build_statement(name), odd_data)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_data(odd_data, name):
    assert run_sql(build_statement(name), odd_data).num_rows > 0
