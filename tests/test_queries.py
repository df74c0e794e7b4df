"""Tests for the named queries, run against their reference SQL and on empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.odd_rows import write_edge_case_tables, write_empty_tables
from tests.statements import REFERENCE_SQL
from ticklake.catalog import QUERIES, Query
from ticklake.plans.refresh import MissingDayError, single_day_rerun


def name_of(query: Query) -> str:
    return query.__name__


def submit_selected_queries(
    request, spark, data_dir: str
) -> Iterator[dict[Query, Future]]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {
        query: pool.submit(lambda query_fn: query_fn(spark, data_dir).toArrow(), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def odd_dir(data_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(data_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory) -> str:
    return write_empty_tables(data_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    yield from submit_selected_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    yield from submit_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_reference_sql(query, odd_results, odd_dir):
    expected = run_sql(REFERENCE_SQL[query], odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(odd_results[query].result(), expected)


@pytest.mark.parametrize(
    "query",
    [query for query in QUERIES.values() if query is not single_day_rerun],
    ids=name_of,
)
def test_query_returns_no_rows_on_empty_tables(query, empty_results):
    assert empty_results[query].result().num_rows == 0


def test_rerun_fails_on_empty_tables(spark, empty_dir):
    with pytest.raises(MissingDayError):
        single_day_rerun(spark, empty_dir)
