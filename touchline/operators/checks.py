"""Four generic data quality checks. Each accepts any DataFrame and returns the violations."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.scratch import materialize


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], rule_column: str
) -> DataFrame:
    """Return each row once per rule whose condition is true, naming the rule in ``rule_column``."""
    violations = F.array_compact(
        F.array(*[F.when(condition, rule) for rule, condition in rules.items()])
    )
    # The filter is redundant, but is pushed down to the scan so valid rows skip building the array.
    return df.filter(reduce(or_, rules.values())).withColumn(
        rule_column, F.explode(violations)
    )


def find_null_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per null required column, identified by ``column_name``."""
    null_checks = {column: F.col(column).isNull() for column in required_columns}
    return find_rule_violations(df, null_checks, "column_name")


def find_duplicate_values(
    df: DataFrame,
    column: str,
    group_keys: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return duplicated non-null values with their ``occurrences`` and any extra measures."""
    non_null_df = df.filter(F.col(column).isNotNull())
    return _aggregate_by_value(non_null_df, column, group_keys, measures).filter(
        F.col("occurrences") > 1
    )


def find_unaccepted_values(
    df: DataFrame,
    column: str,
    accepted_values: Sequence[object],
    group_keys: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return non-null values not in ``accepted_values``, with ``occurrences`` and any measures."""
    return _aggregate_by_value(
        df.filter(~F.col(column).isin(*accepted_values)), column, group_keys, measures
    )


def find_orphan_rows(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child rows with no matching parent, ignoring rows with a null in any key column."""
    keys = list(keys)
    # Compare distinct keys first to avoid key skew and the need to shuffle child rows.
    child_keys = child_df.select(keys).dropna().distinct()
    parent_keys = parent_df.select(keys).distinct()
    return child_df.join(
        materialize(child_keys.join(parent_keys, keys, "left_anti")), keys, "left_semi"
    )


def _aggregate_by_value(
    df: DataFrame, column: str, group_keys: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    return df.groupBy(*group_keys, column).agg(
        F.count("*").alias("occurrences"), *measures
    )
