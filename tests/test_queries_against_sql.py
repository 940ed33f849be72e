"""Check every query that has reference SQL against that SQL, on regular, edge-case and empty tables."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import tablesieve.queries
from tests.helpers import assert_matches_sql


def _discover_queries_with_sql():
    for module in pkgutil.iter_modules(
        tablesieve.queries.__path__, "tablesieve.queries."
    ):
        if module.name.endswith("_sql"):
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module.name)).items():
                if isinstance(sql, str) and callable(
                    query := getattr(query_module, name.lower(), None)
                ):
                    yield pytest.param(query, sql, id=name.lower())


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Submit all selected comparisons to a thread pool, since running them serially leaves most cores idle."""

    def compare(query, sql, data_dir):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            compare, case["query"], case["sql"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(comparisons, query, sql, tables):
    comparisons[query, tables].result()
