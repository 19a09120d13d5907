"""Test that queries match their SQL specs, where defined, and that all queries handle empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from survey_lake.catalog import discover_queries
from survey_lake.specs import get_spec_sql
from tests.compare import assert_same_rows, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SPECS = [name for name, query in QUERIES.items() if get_spec_sql(query)]


@pytest.fixture(scope="module")
def results(request, spark, small, awkward, empty):
    """Yield futures for the selected cases, run concurrently because Spark is mostly idle on small tables."""
    dataset_paths = {"small": small, "awkward": awkward, "empty": empty}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, dataset_paths[tables]).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_query_matches_sql_spec(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), get_spec_sql(QUERIES[name]))
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_returns_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0
