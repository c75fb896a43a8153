"""Tests that exact queries match their DuckDB reference SQL and all queries run on empty tables."""

import importlib
import importlib.util
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.support import assert_same_rows, run_sql
from touchline.queries.catalogue import QUERIES
from touchline.session import temporary_settings


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

TIME_DEPENDENT_QUERIES = [
    "daily_load_audit",
    "standings_as_of",
    "stream_source_health",
    "stream_goal_matching",
]


@pytest.fixture(scope="module")
def finished() -> dict[str, dict[str, Future]]:
    return {}


@pytest.fixture
def result_on(spark, request, finished, name) -> Callable[[str], pa.Table]:
    """Return a function that gets the named query's result for a data directory.

    A query on small tables uses only a few cores, so the first parametrized case of a test runs the
    queries for all selected cases concurrently. Each case then reads its cached result or error.
    """
    test_name = request.node.originalname

    def get_result(data_dir: str) -> pa.Table:
        def run_query(query_name: str) -> pa.Table:
            return QUERIES[query_name](spark, data_dir).toArrow()

        if test_name not in finished:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            query_names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(4) as pool:
                finished[test_name] = {
                    query_name: pool.submit(run_query, query_name)
                    for query_name in query_names
                }
        return finished[test_name][name].result()

    return get_result


def check(actual: DataFrame | pa.Table, data_dir: str, name: str) -> None:
    expected = run_sql(data_dir, get_reference_sql(name))
    assert expected.num_rows, "an empty result would prove nothing"
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_tables(result_on, sample_dir, name):
    check(result_on(sample_dir), sample_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_case_tables(result_on, awkward_dir, name):
    check(result_on(awkward_dir), awkward_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_large_data_code_paths(
    result_on, awkward_dir, as_if_large, name
):
    check(result_on(awkward_dir), awkward_dir, name)


@pytest.mark.parametrize("name", TIME_DEPENDENT_QUERIES)
def test_result_is_independent_of_session_time_zone(
    spark, result_on, awkward_dir, name
):
    # The edge-case report timestamps fall in this time zone's spring DST gap.
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        check(result_on(awkward_dir), awkward_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(result_on, empty_dir, name):
    fixed_row_counts = {"quality_report": 27, "publish_marts": 5, "mart_catalog": 53}
    assert result_on(empty_dir).num_rows == fixed_row_counts.get(name, 0)
