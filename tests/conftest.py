"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import generate_edge_case_tables
from tests.support import collect_sorted_rows, write_tables
from touchline.operators.graphs import HUB_LINKS_SETTING
from touchline.queries.catalogue import QUERIES
from touchline.session import build_session, temporary_settings
from touchline.sources.generations import FULL, GenerationStore
from touchline.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.log.level": "ERROR",
            # In local mode, this lets tasks reuse code already compiled during query planning.
            "spark.sql.artifact.isolation.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the mid-sized (sf0.01) sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with nulls, duplicates, extreme values and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-data query plans on small inputs.

    Disables automatic broadcast joins and partition coalescing, and lowers the graph hub threshold.
    """
    overrides = {
        HUB_LINKS_SETTING: "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, overrides):
        yield


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Return a helper that runs a query on the given tables and collects its sorted rows.

    Pass space-separated ``columns`` to select a subset of the output columns.
    """

    def run_query(name: str, columns: str = "", **tables: list[dict]) -> list[tuple]:
        result = QUERIES[name](spark, write_tables(tmp_path / "inputs", **tables))
        return collect_sorted_rows(result, *columns.split())

    return run_query


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_before(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[str], AbstractContextManager]:
    """Return a context manager that injects and expects a failure before a table is written."""

    @contextmanager
    def inject_failure(table: str) -> Iterator[None]:
        original_new = GenerationStore.new

        def failing_new(
            store: GenerationStore, kind: str = FULL
        ) -> AbstractContextManager:
            if store.path.endswith(f"/{table}"):
                raise RuntimeError("simulated stop")
            return original_new(store, kind)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(GenerationStore, "new", failing_new)
            yield

    return inject_failure
