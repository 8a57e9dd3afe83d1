"""Compare each named query with its reference SQL, executed in DuckDB.

Each query runs on sample data, on edge-case data with the large-scale configuration, and on empty
tables. Queries without reference SQL are tested elsewhere; here they only run on empty input.
"""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from backtrail.queries import named_queries
from backtrail.session import changed_settings
from tests.build import LARGE_SCALE_CONF
from tests.compare import assert_same_rows, run_sql

QUERIES = named_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
SETTINGS = {"sample": {}, "odd": LARGE_SCALE_CONF, "empty": {}}


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""

    def run_query(name, tables):
        session = spark.newSession()
        with changed_settings(session, SETTINGS[tables]):
            return QUERIES[name](session, folders[tables]).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [test.callspec.params for test in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    actual = results[name, tables].result()
    expected = run_sql(SQL[name], folders[tables])
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert actual.num_rows > 0 or tables == "empty"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL])
def test_query_without_sql_returns_no_rows_on_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0
