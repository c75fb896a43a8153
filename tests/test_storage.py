"""Tests for keyed tables and scratch storage."""

from pathlib import Path
from random import Random
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import in_order, collect_sorted_rows
from touchline.sources.keyed_table import KeyedTable, build_edition_partitions
from touchline.sources.scratch import (
    materialize,
    release_materialized,
    create_scratch_folder,
    scratch_scope,
)

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA).coalesce(1)


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == [("key", "int"), ("value", "string")]
    assert table.read().isEmpty()


def test_replace_upserts_or_deletes_all_rows_for_key(table, rows):
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.replace(rows((1, None), (1, None), (4, "e")), keys=rows((1, ""), (2, "")))
    assert collect_sorted_rows(table.read()) == [
        (1, None),
        (1, None),
        (3, "d"),
        (4, "e"),
    ]
    assert collect_sorted_rows(
        table.read(only=rows((2, ""), (3, "")).select("key"))
    ) == [(3, "d")]


def test_read_is_isolated_from_later_writes(table, rows):
    table.overwrite(rows((1, "old")))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("value", F.lit("new")))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, "old")],
        [(1, "new")],
    )


def test_uncommitted_write_is_not_visible(table, rows, tmp_path):
    table.overwrite(rows((1, "old")))
    table.replace(rows((1, "half-written")))
    (tmp_path / "table" / "00000002-changes" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.replace(rows((2, "next")))
    assert collect_sorted_rows(table.read()) == [(1, "old"), (2, "next")]
    assert [Path(path).name for path in table.generations.expired()] == [
        "00000002-changes"
    ]


@pytest.mark.parametrize(("size", "consolidated"), [(5, "full"), (20_000, "folded")])
def test_repeated_writes_match_dict_model_after_compaction(
    table, rows, tmp_path, size, consolidated
):
    rng = Random(size)
    model = {key: [f"first {rng.random()}"] for key in range(size)}
    table.overwrite(rows(*[(key, values[0]) for key, values in model.items()]))
    for step in range(11):
        keys = rng.sample(range(12), 3)
        changes = {key: [f"step {step}"] * rng.randrange(3) for key in keys}
        model |= changes
        new_rows = [(key, value) for key, values in changes.items() for value in values]
        table.replace(rows(*new_rows), keys=rows(*[(key, "") for key in changes]))

    expected = in_order(
        (key, value) for key, values in model.items() for value in values
    )
    assert collect_sorted_rows(table.read()) == expected
    assert (tmp_path / "table" / f"00000010-{consolidated}").exists()
    live_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    expired_dirs = {Path(path).name for path in table.generations.expired()}
    assert expired_dirs and expired_dirs.isdisjoint(live_dirs)


def test_read_prunes_partitions_by_edition(spark, tmp_path):
    schema = "competition_id bigint, year int"
    key_cols = ["competition_id", "year"]
    table = KeyedTable(
        spark, str(tmp_path), schema, key_cols, build_edition_partitions()
    )
    editions = [
        (competition_id, year)
        for competition_id in range(12)
        for year in (1930, 1978, 2026)
    ]
    for _ in range(2):
        table.replace(spark.createDataFrame(editions, schema))

    requested_editions = [(0, 1930), (11, 2026)]
    num_corrupted = 0
    for file in tmp_path.rglob("*.parquet"):
        if set(requested_editions).isdisjoint(
            collect_sorted_rows(pq.ParquetFile(file).read(), *key_cols)
        ):
            num_corrupted += bool(
                file.write_text("corrupted on purpose, so that reading it fails")
            )
    assert num_corrupted > 12
    assert (
        collect_sorted_rows(
            table.read(only=spark.createDataFrame(requested_editions, schema))
        )
        == requested_editions
    )


def test_scratch_tables_are_deleted_on_scope_exit_or_release(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    with scratch_scope() as retain:
        intermediate_df = materialize(spark.range(3))
        result_df = retain(intermediate_df.filter("id > 1"))
    assert not get_table_dir(intermediate_df).exists() and collect_sorted_rows(
        result_df
    ) == [(2,)]
    release_materialized(result_df, spark.range(1))
    assert not get_table_dir(result_df).exists()


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(file).path).is_relative_to(urlparse(checkpoint_dir).path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)
