"""Test every built-in query against its reference SQL, on the sample tables and on dense random data."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.building import Landing
from tests.comparing import assert_same_rows, run_sql
from tests.crowded import land_random_tables
from vitalstrata import queries

STATEMENTS = queries.get_sql_queries()


@pytest.fixture(scope="module", params=["sample", "crowded"])
def folder(request, spark, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_folder")
    landing = Landing(spark, tmp_path_factory.mktemp("crowded"))
    land_random_tables(landing, seed=1)
    return str(landing.folder)


@pytest.fixture(scope="module")
def results(request, spark, folder) -> dict[str, Future]:
    """Return the results of the selected queries, run concurrently because a single query leaves most cores idle."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda query: query(spark, folder).toArrow(), query)
            for name, query in queries.get_queries().items()
            if name in selected_names
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(name, folder, results):
    expected = run_sql(STATEMENTS[name], folder)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
