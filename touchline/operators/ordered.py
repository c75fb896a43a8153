"""Window calculations that stay parallel on skewed data.

A standard window sorts each group in a single task. Here every group is split into *slices*:
contiguous ranges of its sort order, defined by the leading sort keys. Slices are hash-partitioned
and processed independently. Only their boundary rows (the last row, or the first and last few) are
shuffled by group to combine the results. The plan is lazy and does not depend on the data size.

At least one group key is required, and the sort order must break any ties that affect the result.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

Keys = Sequence[str]
Columns = Sequence[Column | str]

# The hash comes first so that sorts and joins mostly compare plain integers.
_SLICE_KEYS = ["_slice_hash", "_slice"]


class Order(NamedTuple):
    """A group's sort ``columns`` and the coarser bucketing keys that split it into ``slices``.

    Rows with equal ``slices`` values must be contiguous in the sort order. Leading sort keys
    satisfy this, and the last may be bucketed with an order-preserving function such as
    ``prefix_bucket`` or ``magnitude_bucket``.
    """

    columns: Columns
    slices: Columns


class RunningAggregate(NamedTuple):
    """A running aggregate's input column, aggregate function and partial-result merge function."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def prefix_bucket(col_name: str, length: int = 2) -> Column:
    """Bucket a string column by its first ``length`` characters, for use as a slice key."""
    return F.left(col_name, F.lit(length))


def magnitude_bucket(column: Column | str) -> Column:
    """Bucket numbers of any scale into logarithmic bins about 1% wide, for use as a slice key."""
    return F.signum(column).cast("int") * F.floor(F.log1p(F.hypot(column, 0)) * 128)


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum that ignores nulls."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_count(condition: Column) -> RunningAggregate:
    """Define a running count of the rows that satisfy ``condition``."""
    return running_sum(F.when(condition, 1).otherwise(0))


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame, keys: Keys, order: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the current row and all preceding rows in its group."""
    slice_window = _window(_SLICE_KEYS, order.columns)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    partials = _repartition_by_slice(df, keys, order).select(
        "*",
        *[
            agg.aggregate(agg.value).over(running_window).alias(name)
            for name, agg in aggregates.items()
        ],
        F.lead(_SLICE_KEYS[0]).over(slice_window).isNull().alias("_last"),
    )
    preceding_window = _window(keys, order.columns).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_totals = F.struct(
        *[
            agg.aggregate(F.col(name)).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    slice_offsets = partials.filter("_last").select(
        *_SLICE_KEYS, preceding_totals.alias("_carried")
    )
    totals = [
        agg.merge(F.col("_carried")[name], F.col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    return partials.join(slice_offsets, _SLICE_KEYS).select(*df.columns, *totals)


def with_row_number(
    df: DataFrame, keys: Keys, order: Order, output_col: str, bounded: bool = False
) -> DataFrame:
    """Add a 1-based row number within each group, as a bigint column.

    Set ``bounded`` to skip slicing when groups are known to stay small regardless of data size.
    """
    if bounded:
        row_number = F.row_number().over(_window(keys, order.columns))
        return df.withColumn(output_col, row_number.cast("bigint"))
    return with_running_aggregates(
        df, keys, order, **{output_col: running_sum(F.lit(1))}
    )


def with_bounded_window_columns(
    df: DataFrame,
    keys: Keys,
    order: Order,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    reach: int = 1,
) -> DataFrame:
    """Add new window columns that look at most ``reach`` rows back or ahead."""
    slice_window = _window(_SLICE_KEYS, order.columns)

    def is_near_boundary(offset: int) -> Column:
        preceding = F.lag(_SLICE_KEYS[0], offset)
        following = F.lead(_SLICE_KEYS[0], offset)
        return (
            preceding.over(slice_window).isNull()
            | following.over(slice_window).isNull()
        )

    # Edge rows depend on rows in other slices. All the rows they need lie within 2 * reach of a
    # slice boundary, so a group-level window over just those margins recomputes them correctly.
    partials = _repartition_by_slice(df, keys, order).withColumns(
        {
            **build_columns(slice_window),
            "_edge": is_near_boundary(reach),
            "_margin": is_near_boundary(2 * reach),
        }
    )
    edge_rows = (
        partials.filter("_margin")
        .withColumns(build_columns(_window(keys, order.columns)))
        .filter("_edge")
    )
    return (
        partials.filter(~F.col("_edge"))
        .unionByName(edge_rows)
        .drop(*_SLICE_KEYS, "_edge", "_margin")
    )


def top_per_group(
    df: DataFrame, keys: Keys, order: Order, limit: int, rank_col: str
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""
    # Below this threshold, Spark applies the group limit on the map side, before the shuffle.
    if limit < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col, F.row_number().over(_window(keys, order.columns))
        )
    else:
        ranked = with_row_number(df, keys, order, rank_col)
    return ranked.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def first_per_group(df: DataFrame, keys: Keys, order: Columns) -> DataFrame:
    """Keep the first row of each group; each task shuffles at most one row per group."""
    ranked = df.withColumn("_place", F.row_number().over(_window(keys, order)))
    return ranked.filter(F.col("_place") == 1).drop("_place")


def _window(keys: Keys, order: Columns) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order)


def _repartition_by_slice(df: DataFrame, keys: Keys, order: Order) -> DataFrame:
    """Repartition by slice, in a single shuffle reused for the slices and their boundary rows.

    Spark reuses a shuffle only when its consumers read the same columns, so each row is packed
    into a single column.
    """
    slice_columns = [*keys, *order.slices]
    packed = df.select(
        F.xxhash64(*slice_columns), F.struct(*slice_columns), F.array(F.struct("*"))
    )
    return (
        packed.toDF(*_SLICE_KEYS, "_row")
        .repartition(*_SLICE_KEYS)
        .select(*_SLICE_KEYS, F.inline_outer("_row"))
    )
