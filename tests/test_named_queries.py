"""Run every named query on regular, edge-case and empty tables, and compare with its SQL equivalent, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.catalog import all_queries, equivalent_sql
from tests.support.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support.compare import assert_same_rows, run_sql

QUERIES = all_queries()
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _run(query, session, data_dir):
    result = query(session, str(data_dir))
    rows = result.collect()
    return result.columns, rows, result._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def datasets(spark, scattered, data_root, tmp_path_factory):
    edge_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_dir, seed=1)
    write_empty_tables(empty_dir)
    return {
        "ordinary": (spark, data_root / "sf0.001"),
        "awkward": (scattered, edge_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def runs(request, datasets):
    """Submit the selected cases to a thread pool up front, as one query on such small tables leaves cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == test_named_query.__name__
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["dataset"], case["name"]): pool.submit(
            _run, QUERIES[case["name"]], *datasets[case["dataset"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["ordinary", "awkward", "empty"])
def test_named_query(runs, datasets, dataset, name):
    columns, rows, plan = runs[dataset, name].result()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    if sql := equivalent_sql(QUERIES[name]):
        expected_columns, expected_rows = run_sql(sql, datasets[dataset][1])
        assert columns == expected_columns
        assert_same_rows(rows, expected_rows)
