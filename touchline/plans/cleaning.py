"""Validate the match feed and split it into clean and quarantined records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.feed_audits import quarantine_reason, record_dispositions
from touchline.operators.feeds import current_matches
from touchline.schemas import INPUT_SCHEMAS, MATCH_KEY
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.scratch import materialize


def clean_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of current match records that passed validation."""
    return KeyedTable(
        spark, f"{root}/clean_matches", INPUT_SCHEMAS["match_rows"], MATCH_KEY
    )


def quarantine_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of current match records that failed validation, each with its reason."""
    schema = f"{INPUT_SCHEMAS['match_rows']}, reason string"
    return KeyedTable(spark, f"{root}/quarantined_matches", schema, MATCH_KEY)


def clean_match_feed(match_rows: DataFrame, root: str) -> DataFrame:
    """Overwrite the clean and quarantine tables under ``root`` and return each record's disposition.

    An invalid correction still supersedes an earlier valid record, because the source has
    retracted that version.
    """
    spark = match_rows.sparkSession
    clean = clean_table(spark, root)
    quarantine = quarantine_table(spark, root)
    current = materialize(
        current_matches(match_rows).withColumn("reason", quarantine_reason())
    )
    clean.overwrite(current.filter(F.col("reason").isNull()))
    quarantine.overwrite(current.filter(F.col("reason").isNotNull()))
    return record_dispositions(match_rows, clean.read(), quarantine.read())
