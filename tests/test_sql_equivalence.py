"""Check that each query with a reference SQL statement returns exactly the same rows as that statement."""

from __future__ import annotations

import sys
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from passbook.cli import find_queries
from passbook.operators import joins
from tests.support import SMALL_SLICE_SETTINGS, assert_matches_sql

QUERIES = find_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def run_selected_queries(
    request, spark, data_dir: str, settings: dict[str, str]
) -> dict[str, Future]:
    """Run the selected tests' queries concurrently, since a single query on tiny tables leaves most cores idle."""

    def run_query(name):
        session = spark.newSession()
        for setting, value in settings.items():
            session.conf.set(setting, value)
        return QUERIES[name](session, data_dir).toArrow()

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, small_dir):
    return run_selected_queries(request, spark, small_dir, {})


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "WORTH_NARROWING_BYTES", 1)
        return run_selected_queries(
            request,
            spark,
            awkward_dir,
            SMALL_SLICE_SETTINGS | {"spark.sql.session.timeZone": "Asia/Kathmandu"},
        )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(sample_results, small_dir, name):
    assert_matches_sql(sample_results[name].result(), STATEMENTS[name], small_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_hot_keys_and_non_utc_time_zone(
    awkward_results, awkward_dir, name
):
    assert (
        assert_matches_sql(
            awkward_results[name].result(), STATEMENTS[name], awkward_dir
        )
        > 0
    )
