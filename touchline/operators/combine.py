"""Small helpers for combining DataFrames."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Spark re-analyses the plan for each union, so a balanced tree is faster than a linear chain.
    left_dfs = dfs[: len(dfs) // 2]
    right_dfs = dfs[len(dfs) // 2 :]
    return union_all(left_dfs).unionByName(
        union_all(right_dfs), allowMissingColumns=True
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row using a join, which unlike a window can split skewed keys."""
    group_totals = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_null_safe(df, group_totals, keys)


def compare_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row in two same-schema DataFrames as ``n_left`` and ``n_right``."""
    tagged_dfs = [
        left.withColumn("_left", F.lit(True)),
        right.withColumn("_left", F.lit(False)),
    ]
    counts = [
        F.count_if("_left").alias("n_left"),
        F.count_if(~F.col("_left")).alias("n_right"),
    ]
    return union_all(tagged_dfs).groupBy(left.columns).agg(*counts)
