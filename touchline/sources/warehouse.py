"""Persisted tables for one deployment: raw documents, rejected downloads and marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import COMPETITION_KEY, EDITION_KEY, INPUT_SCHEMAS, MART_SCHEMAS
from touchline.sources.keyed_table import (
    KeyedTable,
    PartitionSpec,
    by_day,
    build_edition_partitions,
)

_RAW_SCHEMA = f"{INPUT_SCHEMAS['raw_payloads']}, snapshot_id bigint"
_REJECTS_SCHEMA = f"{INPUT_SCHEMAS['source_snapshots']}, verdict string"
_TEAM_EDITIONS_SCHEMA = """
    competition_id bigint, year int, team string, played bigint, won bigint, drawn bigint,
    lost bigint, goals_for bigint, goals_against bigint"""
_RUN_LOG_SCHEMA = """
    run_no int, competition_id bigint, stage string, outcome string, row_count bigint,
    failed_year int, failures bigint"""
_SUPERSEDED_SCHEMA = (
    f"{_RAW_SCHEMA}, verdict string, failures bigint, failed_checks string"
)
_DISCREPANCIES_SCHEMA = (
    "competition_id bigint, mart string, side string, copies bigint, row string"
)


class Warehouse:
    """Tables stored under one root directory. A table that was never written reads as empty.

    Attributes:
        raw: each edition's unmodified source document, from which everything else can be
            rebuilt. ``snapshot_id`` identifies the originating download, if known.
        rejects: downloads that failed validation, with their verdicts.
        derived: the five marts by name, plus ``team_editions``, the per-edition aggregates used
            to update ``team_records`` incrementally without rereading old documents.
        downloads: a persisted copy of the download log, which can be pruned.
        run_log: the outcome of every stage of every daily run, per competition.
        displaced: documents removed from the raw table by a repair, with their validation failures.
        discrepancies: rows that differed between the marts and their published copy when last compared.
    """

    def __init__(self, spark: SparkSession, root: str):
        def build_table(
            name: str,
            schema: str,
            keys: list[str],
            partitions: Sequence[PartitionSpec] = (),
        ) -> KeyedTable:
            return KeyedTable(spark, f"{root}/{name}", schema, keys, partitions)

        self.spark = spark
        self.root = root
        self.raw = build_table(
            "raw_payloads",
            _RAW_SCHEMA,
            EDITION_KEY,
            build_edition_partitions(buckets=1),
        )
        self.rejects = build_table(
            "rejected_downloads", _REJECTS_SCHEMA, ["snapshot_id"]
        )
        self.derived = {
            name: build_table(
                name, schema, COMPETITION_KEY if name == "team_records" else EDITION_KEY
            )
            for name, schema in {
                **MART_SCHEMAS,
                "team_editions": _TEAM_EDITIONS_SCHEMA,
            }.items()
        }
        self.downloads = build_table(
            "downloads",
            INPUT_SCHEMAS["source_snapshots"],
            ["snapshot_id"],
            by_day("fetched_at"),
        )
        self.run_log = build_table("run_log", _RUN_LOG_SCHEMA, ["run_no"])
        self.displaced = build_table(
            "displaced", _SUPERSEDED_SCHEMA, [*EDITION_KEY, "fetched_at", "snapshot_id"]
        )
        self.discrepancies = build_table(
            "discrepancies", _DISCREPANCIES_SCHEMA, COMPETITION_KEY
        )

    def mart(self, name: str) -> DataFrame:
        """Read the current rows of the named mart."""
        return self.derived[name].read()

    def marts(self) -> dict[str, DataFrame]:
        """Read the current rows of all five marts, keyed by name."""
        return {name: self.mart(name) for name in MART_SCHEMAS}
