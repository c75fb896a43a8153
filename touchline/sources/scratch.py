"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_scope", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def _create_folder(spark: SparkSession) -> Folder:
    folder = Folder(spark, f"{_get_scratch_root(spark)}/touchline-{uuid.uuid4().hex}")
    folder.create_temporary()
    if (scope := _active_scope.get()) is not None:
        scope.append(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when its scope (if any) or the application exits."""
    return _create_folder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table and read them back.

    This truncates the lineage in a way that survives executor loss, and lets several plans
    reuse the result without recomputing it.
    """
    spark = rows.sparkSession
    folder = _create_folder(spark)
    rows.write.parquet(f"{folder.path}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _table_folders[table] = folder
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. Other DataFrames are ignored."""
    for table in tables:
        if (folder := _table_folders.pop(table, None)) is not None:
            folder.remove_own()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the scratch folders created within the block and delete them on exit.

    Yields a variant of ``materialize`` for results that must outlive the scope.
    """
    outer_context = copy_context()
    folders: list[Folder] = []
    token = _active_scope.set(folders)
    try:
        yield lambda rows: outer_context.copy().run(materialize, rows)
    finally:
        _active_scope.reset(token)
        for folder in folders:
            folder.remove_own()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
