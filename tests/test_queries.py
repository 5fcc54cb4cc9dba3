"""Compare each named query with its DuckDB reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from threadmood.queries.catalog import named_queries

QUERIES = named_queries()
FOLDERS = ("sample_dir", "odd_dir", "empty_dir")
CASES = [(name, folder) for folder in FOLDERS for name in QUERIES if QUERIES[name].sql]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since query planning dominates on tables this small."""

    def run_query(name, path):
        return QUERIES[name].run(spark, path).toArrow()

    items = [item for item in request.session.items if "results" in item.fixturenames]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"]) for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_matches_reference_sql(request, results, name, folder):
    result = results[name, folder].result()
    assert_matches_sql(result, request.getfixturevalue(folder), QUERIES[name].sql)


def test_all_queries_have_docstrings():
    assert all(query.run.__doc__ for query in QUERIES.values())
