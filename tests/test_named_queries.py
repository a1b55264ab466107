"""Test named queries against their DuckDB reference SQL on typical, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from showtally.plans.listing import discover_queries
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
TABLE_FIXTURES = ("small_tables", "odd_tables", "empty_tables")


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper())


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected queries, run concurrently since one leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_exact_query_matches_reference_sql(results, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        results[name, tables].result(), get_reference_sql(name), data_dir
    )


@pytest.mark.parametrize("tables", ["empty_tables"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_approximate_or_model_query_returns_no_rows_for_empty_input(
    results, name, tables
):
    assert results[name, tables].result().num_rows == 0
