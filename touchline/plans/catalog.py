"""Expose the marts as standard catalog tables for SQL clients that do not use this library."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.combine import union_all
from touchline.schemas import MART_SCHEMAS
from touchline.session import run_concurrently
from touchline.sources.plain_table import truncate_and_load
from touchline.sources.warehouse import Warehouse

DEFAULT_DATABASE = "touchline"


def register_marts(warehouse: Warehouse, database: str = DEFAULT_DATABASE) -> None:
    """Copy each mart to ``<warehouse>/tables/<name>`` as plain Parquet and register it as a table.

    The tables are external and use the session's catalog. Calling this again after a rebuild
    refreshes them under the same names and locations.
    """
    spark = warehouse.spark
    tables_dir = f"{warehouse.root}/tables"

    def copy_mart(name: str) -> None:
        truncate_and_load(warehouse.mart(name), f"{tables_dir}/{name}", "parquet", {})

    run_concurrently(spark, copy_mart, MART_SCHEMAS)
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?", [database, tables_dir]
    )
    for name in MART_SCHEMAS:
        table_name = f"{database}.{name}"
        location = f"{tables_dir}/{name}"
        if spark.catalog.tableExists(table_name):
            spark.sql(
                "ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [table_name, location]
            )
        else:
            spark.catalog.createTable(
                table_name, location, "parquet", warehouse.derived[name].schema
            )
        spark.catalog.refreshTable(table_name)


def data_dictionary(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Return the data type and exact statistics for every column of the registered marts."""
    return union_all(
        _compute_column_statistics(spark.table(f"{database}.{name}")).select(
            F.lit(name).alias("mart"), "*"
        )
        for name in MART_SCHEMAS
    )


def _compute_column_statistics(df: DataFrame) -> DataFrame:
    column_stats = []
    for name, data_type in df.dtypes:
        display_type = "decimal(38, 3)" if data_type == "double" else "string"
        stats = F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count_distinct(name).alias("distinct_values"),
            F.min(name).cast(display_type).cast("string").alias("min_value"),
            F.max(name).cast(display_type).cast("string").alias("max_value"),
        )
        column_stats.append(stats)
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
