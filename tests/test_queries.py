"""Smoke tests on edge-case and empty tables for queries with no DuckDB reference statement."""

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

import barlake.queries
from barlake.queries.statements import load_statements

STATEMENTS = load_statements()
QUERIES = {
    name: function
    for module in pkgutil.iter_modules(barlake.queries.__path__, "barlake.queries.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
DATA_DIR_FIXTURES = ["odd_dir", "data_dir", "empty_dir"]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_query(name, input_dir):
        # Use a separate session per query to isolate the gold temp views it may register.
        return QUERIES[name](spark.newSession(), input_dir).toArrow()

    selected_tests = request.session.items
    cases = [
        item.callspec.params
        for item in selected_tests
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(STATEMENTS)))
def test_queries_without_reference_sql_return_rows_iff_input_is_nonempty(
    results, name, folder
):
    assert bool(len(results[name, folder].result())) == (folder == "odd_dir")
