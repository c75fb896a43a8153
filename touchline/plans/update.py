"""Incremental mart updates for replaced editions.

Only changed documents are parsed, and the result matches a full rebuild. Unlike a full build, an
update is not blocked by data quality tests, so the marts reflect the current source data.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from touchline.operators import marts, staging
from touchline.plans import load
from touchline.plans.build import EDITION_MART_BUILDERS
from touchline.schemas import COMPETITION_KEY, EDITION_KEY, MART_SCHEMAS
from touchline.session import run_concurrently
from touchline.sources.warehouse import Warehouse

ALL_MARTS = tuple(MART_SCHEMAS)


def update_marts(
    warehouse: Warehouse, documents: DataFrame, mart_names: Collection[str] = ALL_MARTS
) -> None:
    """Overwrite the editions in ``documents`` in the given marts, clearing any that yield no rows.

    First and last years are min/max aggregates and cannot be updated by subtraction, so team
    records are re-aggregated from stored per-edition totals, for the affected competitions only.
    """
    matches, goals = staging.stage_for_reuse(documents)
    editions = documents.select(EDITION_KEY)

    def update_mart(name: str) -> None:
        edition_table = "team_editions" if name == "team_records" else name
        warehouse.derived[edition_table].replace(
            EDITION_MART_BUILDERS[edition_table](matches, goals), editions
        )
        if name == "team_records":
            competitions = editions.select(COMPETITION_KEY).distinct()
            records = marts.aggregate_all_time_records(
                warehouse.derived[edition_table].read(only=competitions)
            )
            warehouse.derived[name].replace(records, competitions)

    run_concurrently(warehouse.spark, update_mart, mart_names)


def initialise(warehouse: Warehouse, raw: DataFrame) -> None:
    """Initialise a warehouse from raw documents. Does nothing if the raw table already exists."""
    if not warehouse.raw.exists():
        update_marts(warehouse, raw)
        load.import_raw(warehouse, raw)


def apply_downloads(warehouse: Warehouse, downloads: DataFrame) -> None:
    """Upsert downloads into the raw table and update all marts.

    The raw table is written last. If the job fails before that write, the documents remain
    pending and a retry repeats the whole update.
    """
    documents = load.prepare_pending_documents(warehouse, downloads)
    if documents is not None:
        update_marts(warehouse, documents)
        warehouse.raw.replace(documents)
