"""Check that every query with a SQL equivalent matches DuckDB's result for that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_shop import EdgeCaseShop
from tests.support import (
    assert_same_rows,
    rows,
    multi_partition_session,
    run_sql,
    write_tables,
)
from tillroll import queries

QUERIES = {
    name: (query, statement)
    for name, query in queries.discover_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "supplied": str(data_dir / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **EdgeCaseShop(1).tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def answers(request, spark, folders):
    """Yield a future for each selected test case, running them concurrently to keep cores busy."""

    def execute_query(name, dataset):
        session = (
            multi_partition_session(spark)
            if dataset == "awkward"
            else spark.newSession()
        )
        result_df = QUERIES[name][0](session, folders[dataset])
        return result_df.columns, rows(result_df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(execute_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["supplied", "awkward", "empty"])
def test_query_matches_reference_sql(answers, folders, name, data):
    columns, actual = answers[name, data].result()
    expected = run_sql(folders[data], QUERIES[name][1])
    assert columns == list(expected.columns)
    assert_same_rows(actual, expected.fetchall())
    assert actual or data == "empty"
