"""Football tournament analytics on Apache Spark.

A command exits with status 1 if any competition or document failed, and with 2 if it could not run.
"""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import serving, staging
from touchline.plans import build, catalog, load, quality, update
from touchline.plans.export import export_year
from touchline.plans.reconcile import reconcile
from touchline.plans.repair import roll_back
from touchline.plans.run_log import run_daily_refresh
from touchline.queries.catalogue import QUERIES
from touchline.session import build_session
from touchline.sources.exports import LAYOUT_BUILDERS
from touchline.sources.folders import Folder
from touchline.sources.generations import GenerationStore
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.publishing import PublishError, PublishTarget, publish
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table, read_tables, stream_table
from touchline.sources.warehouse import Warehouse
from touchline.streaming import downloads, feeds, goal_matching

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], int | None]

_REPORTS = (
    "tournaments",
    "standings",
    "scorers",
    "trends",
    "upsets",
    "teams",
    "summary",
)
_STREAMS = (
    "raw",
    "marts",
    "source-health",
    "matches",
    "standings",
    "scorers",
    "goal-pairs",
)


def run_refresh(spark: SparkSession, args: Namespace) -> int:
    """Run the daily refresh: load the expected editions, then build, test and publish the marts."""
    tables = read_tables(spark, args.data, "expected_editions", "source_snapshots")
    target = PublishTarget.from_settings(spark.conf.getAll)
    runs = run_daily_refresh(Warehouse(spark, args.warehouse), *tables, target)
    return _write_or_show_with_status(runs, F.col("cause").isNotNull(), args)


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Merge the downloads into the raw table, keeping each edition's latest valid document."""
    warehouse = Warehouse(spark, args.warehouse)
    raw_before = warehouse.raw.read()
    load.merge_downloads(warehouse, read_table(spark, args.data, "source_snapshots"))
    _write_or_show(load.merge_report(raw_before, warehouse.raw.read()), args)


def run_load_files(spark: SparkSession, args: Namespace) -> int:
    """Load the expected editions from a folder of <competition_id>/<year>/cup.json files."""
    expected = read_table(spark, args.data, "expected_editions")
    editions = load.load_document_files(
        Warehouse(spark, args.warehouse), args.folder, expected
    )
    return _write_or_show_with_status(editions, ~F.col("loaded"), args)


def run_build(spark: SparkSession, args: Namespace) -> int:
    """Rebuild and test the marts from the raw table, without loading new data."""
    warehouse = _get_loaded_warehouse(spark, args)
    report = build.build_report(
        build.build_marts(warehouse.raw.read(), warehouse), warehouse
    )
    return _write_or_show_with_status(report, ~F.col("passed"), args)


def run_check(spark: SparkSession, args: Namespace) -> int:
    """Run the data tests on the raw table and all derived models, without writing any marts."""
    results = build.run_checks(
        build.derive_models(_get_loaded_warehouse(spark, args).raw.read())
    )
    return _write_or_show_with_status(
        quality.summarise_checks(results.failures), F.col("failures") > 0, args
    )


def run_publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the marts to the target in the spark.touchline.publish.* settings, if there is one."""
    publish(
        _get_built_warehouse(spark, args).marts(),
        PublishTarget.from_settings(spark.conf.getAll),
    )


def run_reconcile(spark: SparkSession, args: Namespace) -> int:
    """Compare the marts with their published copy and store the mismatched rows."""
    target = PublishTarget.from_settings(spark.conf.getAll)
    if target is None:
        raise ValueError("no target is set, so there is nothing to compare with")
    report = reconcile(_get_built_warehouse(spark, args), target)
    return _write_or_show_with_status(report, F.col("status") != "in sync", args)


def run_catalog(spark: SparkSession, args: Namespace) -> None:
    """Register the marts as Parquet tables in the session catalog and show the data dictionary."""
    catalog.register_marts(_get_built_warehouse(spark, args), args.database)
    _write_or_show(catalog.data_dictionary(spark, args.database), args)


def run_roll_back(spark: SparkSession, args: Namespace) -> int:
    """Roll back each stored document that fails the data tests to its latest passing version."""
    history = read_tables(spark, args.data, "raw_payloads", "source_snapshots")
    report = roll_back(_get_loaded_warehouse(spark, args), *history)
    return _write_or_show_with_status(report, F.col("action") == "unrepairable", args)


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export each competition's standings and scorers for one year, overwriting earlier exports."""
    standings, scorers = map(
        _get_built_warehouse(spark, args).mart, ("standings", "top_scorers")
    )
    export_year(standings, scorers, args.year, args.folder, args.format)


def run_report(spark: SparkSession, args: Namespace) -> None:
    """Show a report from the stored marts, in display order."""
    warehouse = _get_built_warehouse(spark, args)
    read_mart, year = warehouse.mart, args.year
    limit_kwargs = {} if args.limit is None else {"limit": args.limit}
    reports = {
        "tournaments": lambda: serving.list_tournaments(
            staging.stage_tournaments(warehouse.raw.read())
        ),
        "standings": lambda: serving.standings_for_year(read_mart("standings"), year),
        "scorers": lambda: serving.scorers_for_year(
            read_mart("top_scorers"), year, **limit_kwargs
        ),
        "trends": lambda: serving.trends_by_year(read_mart("scoring_trends")),
        "upsets": lambda: serving.top_upsets(
            read_mart("knockout_upsets"), **limit_kwargs
        ),
        "teams": lambda: serving.top_teams(read_mart("team_records"), **limit_kwargs),
        "summary": lambda: serving.year_summary(read_mart("scoring_trends"), year),
    }
    report = reports[args.name]()
    # The leading columns of every report are its sort keys.
    _write_or_show(report.orderBy(report.columns[:2]), args)


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the raw table, the staged models and the marts."""
    warehouse = _get_loaded_warehouse(spark, args)
    raw = warehouse.raw.read()
    staged = build.get_staged_models(
        raw, staging.stage_matches(raw), staging.stage_goals(raw)
    )
    build.register_views({**staged, **warehouse.marts()})
    _write_or_show(spark.sql(args.statement), args)


def run_follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files that have arrived since its last run."""
    warehouse = Warehouse(spark, args.warehouse)
    root = args.warehouse

    def read_stream(name: str) -> DataFrame:
        return stream_table(spark, args.data, name, args.files_per_batch)

    def sync_live_marts() -> KeyedTable:
        # These marts skip the data tests, so they are stored separately from the published ones.
        live_warehouse = Warehouse(spark, f"{root}/live")
        update.initialise(live_warehouse, warehouse.raw.read())
        downloads.sync_marts(read_stream("source_snapshots"), live_warehouse)
        return live_warehouse.derived["scoring_trends"]

    jobs = {
        "raw": lambda: downloads.sync_raw_table(
            read_stream("source_snapshots"), warehouse
        ),
        "marts": sync_live_marts,
        "source-health": lambda: downloads.sync_source_health(
            read_stream("source_snapshots"), root
        ),
        "matches": lambda: feeds.sync_current_matches(read_stream("match_rows"), root),
        "standings": lambda: feeds.sync_standings(read_stream("match_rows"), root),
        "scorers": lambda: feeds.sync_top_scorers(read_stream("goal_rows"), root),
        "goal-pairs": lambda: goal_matching.sync_goal_pairs(
            read_stream("goal_rows"), read_stream("match_rows"), root
        ),
    }
    _write_or_show(jobs[args.name]().read(), args)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over the input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def run_expired(spark: SparkSession, args: Namespace) -> None:
    """List the expired generations of a warehouse's tables, for a retention job."""
    for table in Folder(spark, args.warehouse).names():
        for path in GenerationStore(spark, f"{args.warehouse}/{table}").expired():
            print(path)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands."""
    parser = ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *shared_options: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
        if "data" in shared_options:
            command.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        if "warehouse" in shared_options:
            command.add_argument(
                "--warehouse", required=True, help="folder of the written tables"
            )
        if "year" in shared_options:
            command.add_argument("--year", type=int, default=serving.CURRENT_YEAR)
        if "output" in shared_options:
            command.add_argument(
                "--output", help="write the whole result to this new folder"
            )
            command.add_argument(
                "--show", type=int, default=50, help="rows to print otherwise"
            )
        return command

    add_command("refresh", run_refresh, "data", "warehouse", "output")
    add_command("load", run_load, "data", "warehouse", "output")
    add_command(
        "load-files", run_load_files, "data", "warehouse", "output"
    ).add_argument("folder")
    add_command("build", run_build, "warehouse", "output")
    add_command("check", run_check, "warehouse", "output")
    add_command("publish", run_publish, "warehouse")
    add_command("reconcile", run_reconcile, "warehouse", "output")
    catalog_parser = add_command("catalog", run_catalog, "warehouse", "output")
    catalog_parser.add_argument("--database", default=catalog.DEFAULT_DATABASE)
    add_command("roll-back", run_roll_back, "data", "warehouse", "output")
    export_parser = add_command("export", run_export, "warehouse", "year")
    export_parser.add_argument("format", choices=LAYOUT_BUILDERS)
    export_parser.add_argument("folder")
    report_parser = add_command("report", run_report, "warehouse", "year", "output")
    report_parser.add_argument("name", choices=_REPORTS)
    report_parser.add_argument(
        "--limit", type=int, help="places to list for scorers, upsets and teams"
    )
    add_command("sql", run_sql, "warehouse", "output").add_argument("statement")
    follow_parser = add_command("follow", run_follow, "data", "warehouse", "output")
    follow_parser.add_argument("name", choices=_STREAMS)
    follow_parser.add_argument("--files-per-batch", type=int)
    query_parser = add_command("query", run_query, "data", "output")
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of %(choices)s"
    )
    add_command("expired", run_expired, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    try:
        return args.run(build_session(dict(args.conf)), args) or 0
    except (AnalysisException, FileNotFoundError, PublishError, ValueError) as error:
        log.error("%s", error)
        return 2


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _get_loaded_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.raw.exists():
        raise FileNotFoundError(
            f"{args.warehouse} has no raw table; run refresh or load first"
        )
    return warehouse


def _get_built_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not all(table.exists() for table in warehouse.derived.values()):
        raise FileNotFoundError(
            f"{args.warehouse} has no marts; run refresh or build first"
        )
    return warehouse


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=60)


def _write_or_show_with_status(
    df: DataFrame, is_failure: Column, args: Namespace
) -> int:
    """Write or show a job's report with its failures first, and return 1 if there are any."""
    df = materialize(df)
    _write_or_show(df.orderBy(~is_failure, *df.columns), args)
    return 0 if df.filter(is_failure).isEmpty() else 1
