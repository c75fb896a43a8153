"""Queries that run a batch job against a fresh warehouse and report on what it wrote."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import marts
from touchline.operators.combine import join_null_safe, union_all
from touchline.operators.serving import CURRENT_YEAR, TOP_SCORERS_LIMIT, in_year
from touchline.operators.snapshots import get_rows_to_upsert
from touchline.plans import build, catalog, load, quality, refresh, update
from touchline.plans.export import export_year
from touchline.plans.reconcile import reconcile
from touchline.plans.repair import roll_back
from touchline.plans.retention import prune_downloads
from touchline.plans.run_log import run_daily_refresh
from touchline.schemas import COMPETITION_KEY, EDITION_KEY
from touchline.sources import exports
from touchline.sources.publishing import SETTINGS_PREFIX, PublishTarget, publish
from touchline.sources.scratch import materialize, create_scratch_folder
from touchline.sources.tables import read_table, read_tables
from touchline.sources.warehouse import Warehouse

KEEP_DOWNLOADS_FROM = datetime(2026, 7, 1)


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each download as unreachable, invalid JSON, no matches, or accepted."""
    downloads = read_table(spark, data_dir, "source_snapshots")
    return load.validate_downloads(
        Warehouse(spark, create_scratch_folder(spark)), downloads
    )


def replace_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the downloads into a copy of the raw table and report the action per edition."""
    raw, downloads = read_tables(spark, data_dir, "raw_payloads", "source_snapshots")
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    load.import_raw(warehouse, raw)
    before = warehouse.raw.read()
    load.merge_downloads(warehouse, downloads)
    return load.merge_report(before, warehouse.raw.read())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results of the 27 data quality checks on the raw table and derived models."""
    models = build.derive_models(read_table(spark, data_dir, "raw_payloads"))
    return quality.summarise_checks(build.run_checks(models).failures)


def publishable_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored competition can be published and which checks it failed."""
    models = build.derive_models(read_table(spark, data_dir, "raw_payloads"))
    return build.run_checks(models).verdicts


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the marts from the raw table, and write the competitions that pass."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    build_result = build.build_marts(
        read_table(spark, data_dir, "raw_payloads"), warehouse
    )
    return build.build_report(build_result, warehouse)


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, publish them to a scratch target, and summarise the published tables."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    target = _create_scratch_target(spark)
    build.build_marts(read_table(spark, data_dir, "raw_payloads"), warehouse)
    tables = warehouse.marts()
    publish(tables, target)
    published_tables = target.read_copies(tables)

    def summarise_mart(name: str) -> DataFrame:
        df = published_tables[name]
        date_col = (
            F.col("match_date")
            if "match_date" in df.columns
            else F.lit(None).cast("string")
        )
        return df.agg(
            F.lit(name).alias("mart"),
            F.count("*").alias("rows_published"),
            F.count_distinct("competition_id").alias("competitions"),
            F.zeroifnull(F.sum(build.CONTROL_COLUMNS[name])).alias("total"),
            F.max(date_col).alias("last_date"),
        )

    return union_all(map(summarise_mart, tables))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh on a copy of the raw table and return each competition's status."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    load.import_raw(warehouse, read_table(spark, data_dir, "raw_payloads"))
    expected, downloads = read_tables(
        spark, data_dir, "expected_editions", "source_snapshots"
    )
    report = refresh.full_refresh(
        warehouse, expected, downloads, _create_scratch_target(spark)
    )
    return report.drop("rows_built", "cause")


def refresh_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh one warehouse twice, without and then with a publish target; return the run log."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    load.import_raw(warehouse, read_table(spark, data_dir, "raw_payloads"))
    expected, downloads = read_tables(
        spark, data_dir, "expected_editions", "source_snapshots"
    )
    for target in (None, _create_scratch_target(spark)):
        run_daily_refresh(warehouse, expected, downloads, target)
    return warehouse.run_log.read()


def mart_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, register them in a dedicated database, and return the data dictionary."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    database = f"marts_{uuid.uuid4().hex}"
    build.build_marts(
        read_table(spark, data_dir, "raw_payloads"), warehouse, with_views=False
    )
    catalog.register_marts(warehouse, database)
    return catalog.data_dictionary(spark, database)


def reconcile_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile marts published from the raw table with marts that include the latest downloads."""
    raw, downloads = read_tables(spark, data_dir, "raw_payloads", "source_snapshots")
    baseline = Warehouse(spark, create_scratch_folder(spark))
    target = _create_scratch_target(spark)
    build.build_marts(raw, baseline, with_views=False)
    publish(baseline.marts(), target)
    current = _create_merged_warehouse(raw, downloads)
    build.build_marts(current.raw.read(), current, with_views=False)
    return reconcile(current, target)


def roll_back_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the downloads, then roll back each load whose document fails data quality checks."""
    raw, downloads = read_tables(spark, data_dir, "raw_payloads", "source_snapshots")
    return roll_back(_create_merged_warehouse(raw, downloads), raw, downloads)


def prune_download_log(
    spark: SparkSession, data_dir: str, cutoff: datetime = KEEP_DOWNLOADS_FROM
) -> DataFrame:
    """Prune a copy of the download log and report each edition's size before and after."""
    download_log = Warehouse(spark, create_scratch_folder(spark)).downloads
    download_log.overwrite(read_table(spark, data_dir, "source_snapshots"))
    return prune_downloads(download_log, cutoff)


def incremental_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the upsets mart for the upserted editions and report row counts before and after."""
    before, after = _update_mart(spark, data_dir, "knockout_upsets")
    versions = [before.withColumn("old", F.lit(1)), after.withColumn("new", F.lit(1))]
    return (
        union_all(versions)
        .groupBy(*EDITION_KEY, "winner", "loser", "points_gap")
        .agg(F.count("old").alias("rows_before"), F.count("new").alias("rows_after"))
    )


def incremental_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update team records for the upserted editions and include each previous match count."""
    before, after = _update_mart(spark, data_dir, "team_records")
    join_keys = [*COMPETITION_KEY, "team"]
    played_before = before.select(*join_keys, F.col("played").alias("played_before"))
    return join_null_safe(after, played_before, join_keys, "left").fillna(
        0, "played_before"
    )


def export_json(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Export one year's standings and scorers as JSON files, and read every value back."""
    return exports.read_json_export(spark, _export(spark, data_dir, year, "json"))


def export_csv(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Export one year's standings and scorers as CSV files, and read every record back."""
    return exports.read_csv_export(spark, _export(spark, data_dir, year, "csv"))


def _create_merged_warehouse(raw: DataFrame, downloads: DataFrame) -> Warehouse:
    """Create a scratch warehouse from ``raw`` and merge the downloads into its raw table."""
    warehouse = Warehouse(raw.sparkSession, create_scratch_folder(raw.sparkSession))
    load.import_raw(warehouse, raw)
    load.merge_downloads(warehouse, downloads)
    return warehouse


def _create_scratch_target(spark: SparkSession) -> PublishTarget | None:
    """Create a scratch publish target to avoid truncating the session's configured target."""
    settings = {"location": create_scratch_folder(spark), "format": "json"}
    return PublishTarget.from_settings(
        {SETTINGS_PREFIX + key: settings[key] for key in settings}
    )


def _update_mart(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Build a mart from the raw table and return it before and after an incremental update."""
    raw, downloads = read_tables(spark, data_dir, "raw_payloads", "source_snapshots")
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    update.update_marts(warehouse, raw, [name])
    before = warehouse.mart(name)
    update.update_marts(
        warehouse, materialize(get_rows_to_upsert(raw, downloads)), [name]
    )
    return before, warehouse.mart(name)


def _export(spark: SparkSession, data_dir: str, year: int, file_format: str) -> str:
    matches, goals = read_tables(spark, data_dir, "match_rows", "goal_rows")
    standings = marts.standings(in_year(matches, year))
    scorers = marts.top_scorers(in_year(goals, year), TOP_SCORERS_LIMIT)
    export_dir = create_scratch_folder(spark)
    export_year(standings, scorers, year, export_dir, file_format)
    return export_dir
