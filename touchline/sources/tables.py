"""Readers for the five input tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import INPUT_SCHEMAS
from touchline.sources.folders import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    if not Folder(spark, data_dir).holds(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {name}.parquet")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches only it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
