"""Publish the finished marts to a secondary target for consumers outside the warehouse."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.session import run_concurrently
from touchline.sources import plain_table

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.touchline.publish."

# Supported file formats, with options that preserve nulls, column names and surrounding whitespace.
_FILE_FORMATS = {
    "parquet": {},
    "orc": {},
    "avro": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class PublishError(RuntimeError):
    """A table could not be loaded into the target."""


@dataclass(frozen=True)
class PublishTarget:
    """The location, format and options used to publish tables.

    For a file format, ``location`` is a folder, and each table is stored as plain files under
    ``<location>/<name>``. Any other format must be a table store connector, with ``location`` a
    table identifier containing a placeholder, such as ``project.dataset.{table}``.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format not in _FILE_FORMATS and "{table}" not in self.location:
            raise ValueError(
                f"use one of the file formats {', '.join(_FILE_FORMATS)}, or give the connector "
                f"{self.format!r} a location with a {{table}} placeholder"
            )

    @classmethod
    def from_settings(cls, settings: Mapping[str, str]) -> "PublishTarget | None":
        """Parse the prefixed ``location``, ``format`` and ``option.*`` keys; None if unset."""

        def get_with_prefix(prefix: str) -> dict[str, str]:
            keys = [key for key in settings if key.startswith(prefix)]
            return {key.removeprefix(prefix): settings[key] for key in keys}

        publish_settings = get_with_prefix(SETTINGS_PREFIX)
        if not publish_settings.get("location"):
            return None
        options = get_with_prefix(f"{SETTINGS_PREFIX}option.")
        return cls(
            publish_settings["location"],
            publish_settings.get("format", cls.format),
            options,
        )

    def truncate_and_load(self, name: str, df: DataFrame) -> None:
        """Overwrite the named table with ``df``."""
        options = self._options_for(name)
        if self.format in _FILE_FORMATS:
            plain_table.truncate_and_load(
                df, f"{self.location}/{name}", self.format, options
            )
        else:
            df.write.format(self.format).options(**options).mode("overwrite").save()

    def read(
        self, spark: SparkSession, name: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a published table from the target."""
        reader = spark.read.format(self.format).options(**self._options_for(name))
        if self.format in _FILE_FORMATS:
            return reader.load(f"{self.location}/{name}", schema=schema)
        return reader.load()

    def read_copies(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Return the published copy of each table, keyed by name."""
        return {
            name: self.read(df.sparkSession, name, format_iso_dates(df).schema)
            for name, df in tables.items()
        }

    def _options_for(self, name: str) -> dict[str, str]:
        if self.format in _FILE_FORMATS:
            return {**_FILE_FORMATS[self.format], **self.options}
        table_option = "dbtable" if self.format == "jdbc" else "table"
        return {**self.options, table_option: self.location.replace("{table}", name)}


def format_iso_dates(df: DataFrame) -> DataFrame:
    """Cast all date columns to yyyy-MM-dd strings, which every target supports."""
    date_cols = [name for name, data_type in df.dtypes if data_type == "date"]
    return df.withColumns({name: F.col(name).cast("string") for name in date_cols})


def publish(
    tables: Mapping[str, DataFrame], target: PublishTarget | None
) -> int | None:
    """Truncate and load each table. Return the total row count, or None if there is no target."""
    if target is None:
        log.info("no target is set, so nothing is published")
        return None

    def publish_table(name: str) -> int:
        observation = Observation()
        df = format_iso_dates(tables[name]).observe(
            observation, F.count("*").alias("rows")
        )
        try:
            target.truncate_and_load(name, df)
        except Exception as error:
            raise PublishError(f"could not publish {name}: {error}") from error
        return observation.get["rows"]

    spark = next(iter(tables.values())).sparkSession
    total_rows = sum(run_concurrently(spark, publish_table, tables).values())
    log.info("published %d rows in %d tables", total_rows, len(tables))
    return total_rows
