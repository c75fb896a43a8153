"""DataFrame helpers shared by the operators: text columns, document keys and work tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.session import temporary_settings
from touchline.sources.scratch import scratch_scope

WHITESPACE = " \t\n\x0b\x0c\r"

# Once a work table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def doc_id() -> Column:
    """Return ``doc_id`` as a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text``, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_hash() -> Column:
    """Hash ``text`` to disambiguate duplicate or null ids. Never used to test text equality."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with null text replaced by an empty string."""
    return docs.select(doc_id(), text_or_empty().alias("text"))


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select the same columns as ``select_texts``, with ``text`` encoded as UTF-8 bytes."""
    return docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))


def keep_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per ``doc_id`` and ``text_hash`` in ``selected_keys``."""
    keyed_df = docs.select(
        F.struct(doc_id(), text_hash()).alias("key"), F.struct("*").alias("row")
    )
    join_keys = selected_keys.select(F.struct("doc_id", "text_hash").alias("key"))
    # Deduplicate before the join, so each task shuffles only one copy of a heavily duplicated row.
    deduplicated = get_first_row_per_key(
        keyed_df, ["key"], F.col("row").dropFields("text").cast("string")
    )
    return deduplicated.join(join_keys, "key", "left_semi").select("row.*")


def get_first_row_per_key(
    df: DataFrame, keys: list[str], order_by: Column
) -> DataFrame:
    """Return the first row per value of ``keys``. Spark drops the others without buffering them."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope that also cleans up shuffle files as soon as each table is written."""
    with temporary_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ), scratch_scope() as materialize:
        yield materialize
