"""Check that every query with a SQL equivalent matches the result of running that SQL in DuckDB."""

import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from itertools import chain

import pytest

from tests.helpers import assert_same_rows, collect_rows, query_duckdb
from tickerloom import plans, streaming
from tickerloom.plans.reports import STANDARD_REPORTS


def discover_sql_queries():
    """Yield each function ``name`` in module ``x`` paired with the ``NAME_SQL`` constant in module ``x_sql``."""
    packages = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    for module in chain(*packages):
        if module.name.endswith("_sql") and not module.name.endswith("common_sql"):
            sql_module = import_module(module.name)
            query_module = import_module(module.name.removesuffix("_sql"))
            for name, query in vars(query_module).items():
                if callable(query) and (
                    sql := getattr(sql_module, f"{name.upper()}_SQL", None)
                ):
                    yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected queries, run concurrently because one small query leaves most cores idle."""

    def run_query(query, data_dir):
        return collect_rows(query(spark, data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        case["folder"]: request.getfixturevalue(case["folder"]) for case in cases
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (c["query"], c["folder"]): pool.submit(
            run_query, c["query"], data_dirs[c["folder"]]
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query, sql", list(discover_sql_queries()))
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_query_matches_reference_sql(results, request, folder, query, sql):
    actual = results[query, folder].result()
    expected = query_duckdb(sql, request.getfixturevalue(folder))

    assert actual
    assert_same_rows(actual, expected, ordered=query.__name__ in STANDARD_REPORTS)
