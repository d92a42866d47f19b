"""Compare every query expressible in SQL with an independent DuckDB reference query."""

from concurrent.futures import Future, ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from attrhouse.queries import discover_queries, get_expected_sql
from tests.helpers import (
    NON_UTC_TIME_ZONE,
    assert_matches_sql,
    paths_of_large_tables,
    get_physical_plan,
    settings,
)

QUERIES = discover_queries()
QUERIES_WITH_EXPECTED_SQL = sorted(
    name for name, query in QUERIES.items() if get_expected_sql(query)
)

# Columns that depend on wall-clock time or load order. Other tests cover them.
IGNORED_COLUMNS = {
    "dim_sources": ["row_create_dtime", "row_update_dtime"],
    "dim_attributes": ["row_create_dtime", "row_update_dtime"],
    "load_log": ["load_start_dtime", "load_end_dtime"],
    "stream_client_keys": ["client_id"],
}

UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]

# Small jobs leave most cores idle, so each test's queries are checked concurrently.
CONCURRENT_CHECKS = 6


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check the plan of every DataFrame a query writes, in addition to the one it returns."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args):
        assert_scalable(writer._df)
        original_write(writer, *args)

    with mock.patch.object(DataFrameWriter, "parquet", check_and_write):
        yield


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert_scalable(result_df)
    if name in QUERIES_WITH_EXPECTED_SQL:
        ignored_columns = IGNORED_COLUMNS.get(name, [])
        assert_matches_sql(
            result_df, data_dir, get_expected_sql(QUERIES[name]), ignored_columns
        )
    return result_df


def run_selected_query_checks(request, spark, data_dir) -> dict[str, Future]:
    """Check the queries of selected tests using the calling fixture; return completed futures."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(CONCURRENT_CHECKS) as pool:
        return {name: pool.submit(check, spark, name, data_dir) for name in query_names}


@pytest.fixture(scope="module")
def realistic_checks(request, spark, sample_dir):
    return run_selected_query_checks(request, spark, sample_dir)


@pytest.fixture(scope="module")
def odd_checks(request, spark, odd_dir):
    with paths_of_large_tables(spark), settings(spark, NON_UTC_TIME_ZONE):
        return run_selected_query_checks(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_checks(request, spark, empty_dir):
    return run_selected_query_checks(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_on_realistic_tables(realistic_checks, name):
    realistic_checks[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_on_edge_cases_with_large_table_code_paths(odd_checks, name):
    odd_checks[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_on_empty_tables(empty_checks, name):
    result_df = empty_checks[name].result()
    assert name in QUERIES_WITH_EXPECTED_SQL or result_df.isEmpty()
