"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module, util

import pytest

from firmlake.plans.directory import all_queries
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, run_duckdb, settings

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if util.find_spec(module)
        else None
    )


parametrize_sql_queries = pytest.mark.parametrize(
    "name", [name for name in QUERIES if get_reference_sql(name)]
)


def check(spark, name: str, data_dir: str) -> list[tuple]:
    columns, expected = run_duckdb(data_dir, get_reference_sql(name))
    result = QUERIES[name](spark, data_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)
    return expected


def check_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Check the queries of all selected tests that use the calling fixture, in parallel for speed."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, name, data_dir) for name in names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return check_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_messy(request, spark, messy_dir):
    with settings(spark, LARGE_DATA_SETTINGS):
        return check_selected_queries(request, spark, messy_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return check_selected_queries(request, spark, empty_dir)


@parametrize_sql_queries
def test_matches_sql_on_sample_tables(on_sample, name):
    assert on_sample[name].result()


@parametrize_sql_queries
def test_matches_sql_on_messy_tables_with_large_data_settings(on_messy, name):
    assert on_messy[name].result()


@parametrize_sql_queries
def test_matches_sql_on_empty_tables(on_empty, name):
    on_empty[name].result()
