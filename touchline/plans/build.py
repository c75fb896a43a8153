"""Full build: derive all models from the raw table, run quality checks and write passing competitions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.documents import is_too_large
from touchline.operators import marts, results, staging
from touchline.operators.combine import union_all
from touchline.plans import quality
from touchline.schemas import COMPETITION_KEY, MART_SCHEMAS
from touchline.session import run_concurrently
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

# Builders for tables whose rows each depend on a single edition. Each takes (matches, goals).
EDITION_MART_BUILDERS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "standings": lambda matches, goals: marts.standings(matches, bounded=True),
    "top_scorers": lambda matches, goals: marts.top_scorers(goals, bounded=True),
    "scoring_trends": lambda matches, goals: marts.scoring_trends(matches),
    "knockout_upsets": lambda matches, goals: marts.knockout_upsets(matches),
    "team_editions": lambda matches, goals: marts.team_editions(matches),
}

# The column summed as a control total when each mart is copied.
CONTROL_COLUMNS = {
    "standings": "points",
    "top_scorers": "goals",
    "scoring_trends": "total_goals",
    "knockout_upsets": "points_gap",
    "team_records": "won",
}


@dataclass(frozen=True)
class BuildResult:
    """The models and quality check results of a build.

    Attributes:
        models: all models keyed by name, including rows from failing competitions.
        failures: the failure count per competition and check.
        verdicts: whether each competition ``passed``, and any checks it failed.
    """

    models: Mapping[str, DataFrame]
    failures: DataFrame
    verdicts: DataFrame


def get_staged_models(
    raw: DataFrame, matches: DataFrame, goals: DataFrame
) -> dict[str, DataFrame]:
    """Return the raw table and the staging and intermediate models, keyed by SQL name."""
    return {
        "raw_payloads": raw,
        "stg_tournaments": staging.stage_tournaments(raw),
        "stg_matches": matches,
        "stg_goals": goals,
        "int_team_match_results": results.team_match_results(matches),
        "int_match_outcomes": results.match_outcomes(matches),
    }


def register_views(models: Mapping[str, DataFrame]) -> None:
    """Register each model as a temporary view for ``spark.sql``."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)


def derive_models(raw: DataFrame) -> dict[str, DataFrame]:
    """Return all models keyed by name. Documents are parsed eagerly, once for all models."""
    matches, goals = staging.stage_for_reuse(raw)
    tables = {
        name: builder(matches, goals) for name, builder in EDITION_MART_BUILDERS.items()
    }
    tables["team_records"] = marts.aggregate_all_time_records(tables["team_editions"])
    return {**get_staged_models(raw, matches, goals), **tables}


def run_checks(models: Mapping[str, DataFrame]) -> BuildResult:
    """Run all quality checks on the models without stopping at the first failure.

    A well-formed document that is too large to stage is treated as a null payload. This blocks
    its competition from being published with an edition missing.
    """
    readable_payload = F.when(~is_too_large(F.col("payload")), F.col("payload"))
    raw = models["raw_payloads"].withColumn("payload", readable_payload)
    failures = materialize(quality.count_failures({**models, "raw_payloads": raw}))
    verdicts = materialize(
        quality.competition_verdicts(models["raw_payloads"], failures)
    )
    return BuildResult(models, failures, verdicts)


def build_marts(
    raw: DataFrame, warehouse: Warehouse, with_views: bool = True
) -> BuildResult:
    """Rebuild the marts for the competitions in ``raw`` that pass every check.

    A passing competition's rows are fully replaced; other competitions are left unchanged. Only
    changed editions are written, so a build with no changes writes nothing.
    """
    spark = warehouse.spark
    models = derive_models(raw)
    # Materialize first so that the rows written are exactly the rows that were checked.
    materialized = run_concurrently(
        spark, lambda name: materialize(models[name]), warehouse.derived
    )
    build = run_checks({**models, **materialized})
    passing_keys = build.verdicts.filter("passed").select(COMPETITION_KEY)

    def write_table(name: str) -> None:
        table = warehouse.derived[name]
        rebuilt = materialized[name].join(passing_keys, COMPETITION_KEY, "left_semi")
        table.exchange(
            table.read().join(passing_keys, COMPETITION_KEY, "left_semi"), rebuilt
        )

    run_concurrently(spark, write_table, warehouse.derived)
    if with_views:
        register_views({**build.models, **warehouse.marts()})
    return build


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and control total of each mart, per competition present in it."""
    amounts = union_all(
        tables[name].select(
            *COMPETITION_KEY, F.lit(name).alias("mart"), F.col(column).alias("amount")
        )
        for name, column in CONTROL_COLUMNS.items()
    )
    return amounts.groupBy(*COMPETITION_KEY, "mart").agg(
        F.count("*").alias("rows"), F.zeroifnull(F.sum("amount")).alias("total")
    )


def build_report(build: BuildResult, warehouse: Warehouse) -> DataFrame:
    """Report rows built, control total, check status and rows stored per competition and mart."""
    join_keys = [*COMPETITION_KEY, "mart"]
    built = compute_control_totals(build.models).withColumnRenamed("rows", "rows_built")
    written = compute_control_totals(warehouse.marts()).select(
        *join_keys, F.col("rows").alias("rows_written")
    )
    return (
        build.verdicts.withColumn("mart", F.explode(F.lit(list(MART_SCHEMAS))))
        .join(built, join_keys, "left")
        .join(written, join_keys, "left")
        .select(*join_keys, "rows_built", "total", "passed", "rows_written")
        .fillna(0, ["rows_built", "total", "rows_written"])
    )
