"""Test that every query with reference SQL returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logtally.catalog import QUERIES, sql_files, load_query_sql
from tests.helpers import (
    disable_broadcast_and_coalescing,
    assert_same_rows,
    collect_sorted,
    run_sql,
)

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_files()]


def run_selected(request, spark, data_dir):
    """Run the queries for tests using the calling fixture, concurrently because planning dominates on small data."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, medium_dir):
    return run_selected(request, spark, medium_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with disable_broadcast_and_coalescing(spark):
        return run_selected(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected(request, spark, empty_dir)


def assert_matches_sql(futures, data_dir, name):
    actual = futures[name].result()
    expected = run_sql(data_dir, load_query_sql(name))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, collect_sorted(expected))
    return expected.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_results, medium_dir, name):
    assert assert_matches_sql(sample_results, medium_dir, name) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_without_broadcast_joins(
    awkward_results, awkward_dir, name
):
    assert assert_matches_sql(awkward_results, awkward_dir, name) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(empty_results, empty_dir, name):
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(empty_results, empty_dir, name)
    else:
        assert_same_rows(
            empty_results[name].result(),
            [("/", 0, None)] if name == "click_depth" else [],
        )
