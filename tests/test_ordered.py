"""Tests that sliced window calculations match native Spark window functions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from touchline.operators import ordered
from touchline.operators.ordered import Order
from touchline.session import temporary_settings


def order_by_place(direction=F.asc) -> Order:
    return Order([direction("place")], slices=[F.floor(F.col("place") / 1500)])


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(0)
    keys = (
        ["hot"] * 200 + [None] * 40 + ["warm"] * 9 + [f"cold{n % 9}" for n in range(20)]
    )
    positions = rng.sample(range(10_000), len(keys))
    records = [
        (key, position, rng.choice([None, -2, 1, 5]))
        for key, position in zip(keys, positions)
    ]
    return spark.createDataFrame(
        records, "key string, place int, value int"
    ).checkpoint()


def test_running_aggregates(rows, as_if_large):
    keys = ["key"]
    order = order_by_place(F.desc)
    value = F.col("value")
    running_window = Window.partitionBy(*keys).orderBy(*order.columns)
    actual_df = ordered.with_running_aggregates(
        rows,
        keys,
        order,
        total=ordered.running_sum(value),
        least=ordered.running_min(value),
    )
    expected_columns = {
        "total": F.sum(value).over(running_window),
        "least": F.min(value).over(running_window),
    }
    assert_same_rows(actual_df, rows.withColumns(expected_columns))


@pytest.mark.parametrize("reach", [1, 5, 40])
def test_bounded_windows_span_slice_boundaries(rows, as_if_large, reach):
    def build_columns(window):
        return {
            "behind": F.lag("place", reach).over(window),
            "ahead": F.lead("place", reach).over(window),
            "around": F.sum("value").over(window.rowsBetween(-reach, reach)),
        }

    actual_df = ordered.with_bounded_window_columns(
        rows, ["key"], order_by_place(), build_columns, reach
    )
    assert_same_rows(
        actual_df,
        rows.withColumns(build_columns(Window.partitionBy("key").orderBy("place"))),
    )


@pytest.mark.parametrize("limit", [0, 3, 5000])
def test_top_per_group(rows, as_if_large, limit):
    rank = F.row_number().over(Window.partitionBy("key").orderBy("place"))
    expected_df = rows.withColumn("rank", rank).filter(F.col("rank") <= limit)
    assert_same_rows(
        ordered.top_per_group(rows, ["key"], order_by_place(), limit, "rank"),
        expected_df,
    )


def test_skewed_key_is_split_across_partitions(spark):
    num_rows, row_id = 600_000, F.col("id")
    df = spark.range(num_rows).withColumn(
        "key", F.when(row_id % 3 == 0, -1).otherwise(row_id % 999)
    )
    order = Order(["id"], slices=[ordered.magnitude_bucket("id")])
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        hot_key_df = ordered.with_row_number(df, ["key"], order, "place").filter(
            "key = -1"
        )
        partition_stats_df = hot_key_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"),
            F.every(F.col("place") == row_id / 3 + 1).alias("right"),
        )
        partition_stats = partition_stats_df.collect()
    assert all(stats.right for stats in partition_stats)
    assert sum(stats.rows for stats in partition_stats) == num_rows / 3
    assert max(stats.rows for stats in partition_stats) < num_rows / 5
