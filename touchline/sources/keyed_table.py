"""Merge-on-read Parquet tables with atomic upserts and deletes by key, without a full rewrite."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.combine import compare_row_counts, join_null_safe, union_all
from touchline.sources.folders import Folder
from touchline.sources.generations import CHANGES, FOLDED, FULL, GenerationStore
from touchline.sources.scratch import materialize, scratch_scope

_MAX_CHANGE_SETS = 8
# A tombstone row contains only a key and marks that key's earlier rows as deleted.
_TOMBSTONE_COLUMN = "_void"


class PartitionSpec(NamedTuple):
    """An integer partition column derived from one source column by a SQL expression.

    All rows of a key must map to the same partition, and cardinality must be low enough to list.
    """

    name: str
    column: str
    formula: str = "{}"

    def value(self) -> Column:
        """Return the expression for a row's partition value."""
        return F.expr(self.formula.format(self.column)).cast("int").alias(self.name)


def build_edition_partitions(buckets: int = 4) -> list[PartitionSpec]:
    """Partition by year and competition hash bucket. A table's bucket count must not change."""
    bucket = PartitionSpec(
        "in_bucket", "competition_id", f"pmod(xxhash64({{}}), {buckets})"
    )
    return [PartitionSpec("in_year", "year"), bucket]


def by_day(column: str) -> list[PartitionSpec]:
    """Partition by the date of a timestamp column."""
    return [PartitionSpec("on_day", column, "unix_date(CAST({} AS DATE))")]


class KeyedTable:
    """A table that is updated by replacing all rows for a key.

    Every write adds a generation: either a full snapshot or just the changed keys. Reads resolve
    each key to the latest generation that contains it. Writes are therefore idempotent, and a
    DataFrame returned by ``read`` is not affected by later writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partitions: Sequence[PartitionSpec] = (),
    ):
        self.spark = spark
        self.partitions = list(partitions)
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema)
        self.generations = GenerationStore(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return bool(self.generations.live())

    def read(
        self, only: DataFrame | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet.

        ``near`` prunes the scan to the partitions that its rows map to. ``only`` prunes the same
        way and also semi-joins on its columns, a subset of the key columns; nulls never match.
        """
        scans = [self._scan(path) for path in self.generations.live()]
        if not scans:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()})"
                for field in self.schema
            ]
            return (
                self.spark.range(0)
                .selectExpr(*null_exprs)
                .toDF(*self.schema.names)
                .limit(0)
            )
        if only is not None:
            only = near = materialize(only.distinct())
            scans = [df.join(only, only.columns, "left_semi") for df in scans]
        if near is not None:
            partition_filter = self._in_partitions_of(near)
            scans = [df.filter(partition_filter) for df in scans]
        *change_sets, df = scans
        if change_sets:
            changes = self._newest(change_sets)
            changed_keys = changes.select(self.keys).distinct()
            unchanged = join_null_safe(df, changed_keys, self.keys, "left_anti")
            df = unchanged.unionByName(changes.filter(~F.col(_TOMBSTONE_COLUMN)))
        return df.select(self.schema.names)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df.select(self.schema.names), FULL)

    def replace(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing all rows for its keys, and delete any other ``keys`` given."""
        active = self.generations.live()
        if not active:
            self.overwrite(df)
            return
        if len(active) > _MAX_CHANGE_SETS:
            self._consolidate(active)
        changes = df.select(*self.schema.names, F.lit(False).alias(_TOMBSTONE_COLUMN))
        if keys is not None:
            changes = union_all(
                [changes, keys.select(*self.keys, F.lit(True).alias(_TOMBSTONE_COLUMN))]
            )
        self._write(changes, CHANGES)

    def exchange(self, old: DataFrame, new: DataFrame) -> None:
        """Replace the stored rows ``old`` with ``new``, writing only the keys that changed."""
        if not self.exists():
            self.overwrite(new)
            return
        with scratch_scope():
            counts = compare_row_counts(old, new.select(old.columns))
            changed = materialize(
                counts.filter("n_left != n_right").select(self.keys).distinct()
            )
            if not changed.isEmpty():
                self.replace(
                    join_null_safe(new, changed, self.keys, "left_semi"), changed
                )

    def _consolidate(self, active_paths: list[str]) -> None:
        """Speed up reads by compacting change sets into one, or into a full snapshot if large."""
        *change_sizes, snapshot_size = (
            Folder(self.spark, path).size() for path in active_paths
        )
        if sum(change_sizes) > snapshot_size / 4:
            self.overwrite(self.read())
        else:
            self._write(
                self._newest([self._scan(path) for path in active_paths[:-1]]), FOLDED
            )

    def _newest(self, change_sets: list[DataFrame]) -> DataFrame:
        """Return each key's rows from the first (newest) change set that contains it."""
        if len(change_sets) == 1:
            return change_sets[0]
        with_age = [
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(change_sets)
        ]
        changes = union_all(with_age)
        min_ages = changes.groupBy(self.keys).agg(F.min("_age").alias("_age"))
        return join_null_safe(changes, min_ages, min_ages.columns, "left_semi").drop(
            "_age"
        )

    def _in_partitions_of(self, df: DataFrame) -> Column:
        specs = [spec for spec in self.partitions if spec.column in df.columns]
        if not specs:
            return F.lit(True)
        # At most one row per partition is collected to the driver.
        partitions = df.select(
            F.concat_ws("/", *[spec.value() for spec in specs])
        ).distinct()
        partition_key = F.concat_ws("/", *[spec.name for spec in specs])
        return partition_key.isin([value for (value,) in partitions.collect()])

    def _scan(self, path: str) -> DataFrame:
        schema = StructType(self.schema.fields.copy()).add(_TOMBSTONE_COLUMN, "boolean")
        for spec in self.partitions:
            schema.add(spec.name, "integer")
        return self.spark.read.schema(schema).parquet(path)

    def _write(self, df: DataFrame, kind: str) -> None:
        part_cols = [spec.name for spec in self.partitions]
        if part_cols:
            # Rebalancing avoids a file per task and partition, and still splits skewed partitions.
            part_values = [spec.value() for spec in self.partitions]
            df = df.select("*", *part_values).hint("rebalance", *map(F.col, part_cols))
        # Sort by year first, since most changes affect the year currently being played.
        order = sorted(self.keys, key=lambda key: key != "year")
        with self.generations.new(kind) as path:
            df.sortWithinPartitions(*part_cols, *order).write.partitionBy(
                part_cols
            ).parquet(path)
