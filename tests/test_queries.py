"""Compare queries with their SQL definitions on sample and edge-case data, and check that they handle empty inputs."""

import pytest

from reelmart.definitions import find_definition_files, build_definition_sql
from reelmart.registry import discover_queries
from tests.support import assert_matches_sql, run_queries_concurrently, write_raw

# The end-to-end jobs are slow, so they are run once and checked in test_plans.py.
QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__ != "reelmart.plans.queries"
}
DEFINED = [name for name in QUERIES if name in find_definition_files()]
EMPTY_INPUT_ROW_COUNTS = {
    "catalog_validation_summary": 1,
    "platform_pair_overlap": 6,
    "platform_scorecard": 4,
    "raw_cell_quality": 16,
    "revenue_driver_regression": 6,
    "table_shapes": 7,
    "write_clustered_facts": 7,
}


def _start_selected_queries(request, spark, location):
    """Start the queries for all selected tests that use the requesting fixture."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return run_queries_concurrently(
        {name: QUERIES[name] for name in names}, spark, location
    )


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_data):
    return _start_selected_queries(request, spark, sample_data)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_data):
    return _start_selected_queries(request, spark, odd_data)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    return _start_selected_queries(
        request, spark, write_raw(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", DEFINED)
def test_matches_sql_definition_on_sample_data(name, sample_results, sample_data):
    assert (
        assert_matches_sql(
            sample_results[name].result(), build_definition_sql(name), sample_data
        )
        > 0
    )


@pytest.mark.parametrize("name", DEFINED)
def test_matches_sql_definition_on_edge_cases(name, odd_results, odd_data):
    assert (
        assert_matches_sql(
            odd_results[name].result(), build_definition_sql(name), odd_data
        )
        > 0
    )


@pytest.mark.parametrize("name", QUERIES)
def test_accepts_empty_inputs(name, empty_results):
    assert empty_results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
