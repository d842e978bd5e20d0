"""Check that every built-in query with an exact result matches its SQL equivalent, including data types.

On tables this small, Spark planning and scheduling dominate the runtime, so comparisons run
concurrently in separate sessions. Each test reports the result of one comparison.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from stockframe.plans import changes, exports, sql, syncs
from stockframe.plans.index import get_builtin_queries
from tests.awkward_tables import write_tables
from tests.comparing import assert_matches_sql
from tests.plans import executed_plans

QUERIES = get_builtin_queries()
STATEMENTS = sql.load_statements()


def get_queries_in_modules(*modules) -> list[str]:
    module_names = {module.__name__ for module in modules}
    return [name for name in STATEMENTS if QUERIES[name].__module__ in module_names]


QUERIES_BY_TABLES = {
    "sample": STATEMENTS,
    "awkward": STATEMENTS,
    "first_run": [
        *get_queries_in_modules(syncs, changes),
        "folder_change_rollup",
        "top_stock_changes",
    ],
    "empty": get_queries_in_modules(syncs, exports),
}
CASES = [
    (dataset, query_name)
    for dataset, query_names in QUERIES_BY_TABLES.items()
    for query_name in query_names
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    data_dirs = {
        "sample": data_dir,
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), seed=1),
        "first_run": write_tables(tmp_path_factory.mktemp("first-run"), seed=3, runs=1),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), runs=0),
    }

    def compare_with_sql(dataset: str, query_name: str) -> None:
        session = spark.newSession()
        session.sql(f"CREATE DATABASE {dataset}_{query_name}")
        session.catalog.setCurrentDatabase(f"{dataset}_{query_name}")
        if dataset == "awkward":
            session.conf.set("spark.sql.session.timeZone", "America/New_York")
        with executed_plans(session) as plans:
            assert_matches_sql(
                QUERIES[query_name](session, data_dirs[dataset]),
                STATEMENTS[query_name],
                data_dirs[dataset],
            )
        assert not plans.nodes("Cartesian|NestedLoop|EvalPython")

    selected_cases = [
        test.callspec.params["case"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql(comparisons, case):
    comparisons[case].result()
