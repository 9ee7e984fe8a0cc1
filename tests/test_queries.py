"""Test each query against its reference SQL, where one is defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pubworks.queries.catalog import QUERIES
from tests.comparison import assert_same_rows, run_sql

SQL_QUERY_NAMES = [name for name, query in QUERIES.items() if query.sql]


@pytest.fixture(scope="module", params=["generated", "odd"])
def data_dir(request, tables, odd_tables):
    return odd_tables if request.param == "odd" else tables("sf0.01")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, because a single query leaves most cores idle."""
    tests = [test for test in request.session.items if test.module is request.module]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query(name: str):
        return QUERIES[name].run(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_sql(QUERIES[name].sql, data_dir)
    assert expected.num_rows
    assert_same_rows(results[name].result(), expected)
