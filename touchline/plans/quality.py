"""Data quality checks that a competition must pass before its marts are written or published.

Checks are evaluated per competition, so bad data in one does not block the others.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators import checks
from touchline.operators.combine import union_all
from touchline.schemas import COMPETITION_KEY, STAGES

CHECK_KEYS = ["model", "column_name", "check_name"]


@dataclass(frozen=True)
class Constraints:
    """Column constraints for one model. Each attribute is a check type.

    ``relationships`` maps a foreign key column to the parent model that must contain its values.
    """

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    relationships: Mapping[str, str] = field(default_factory=dict)


Suite = Mapping[str, Constraints]

# The 27 checks on the raw table, the staged models and the marts.
SUITE: Suite = {
    "raw_payloads": Constraints(not_null=["year", "payload"], unique=["year"]),
    "stg_matches": Constraints(
        not_null=["match_key", "team1", "team2", "stage"],
        unique=["match_key"],
        accepted_values={"stage": STAGES},
    ),
    "stg_goals": Constraints(
        not_null=["goal_key", "scorer"],
        unique=["goal_key"],
        relationships={"match_key": "stg_matches"},
    ),
    "stg_tournaments": Constraints(not_null=["year"], unique=["year"]),
    "standings": Constraints(not_null=["position", "team", "points"]),
    "top_scorers": Constraints(not_null=["player", "goals"]),
    "scoring_trends": Constraints(
        not_null=["year", "goals_per_match"], unique=["year"]
    ),
    "knockout_upsets": Constraints(not_null=["winner", "loser"]),
    "team_records": Constraints(not_null=["team"], unique=["team"]),
}


def count_failures(models: Mapping[str, DataFrame], suite: Suite = SUITE) -> DataFrame:
    """Count violations per competition and failed check. All checks run as a single query."""
    violations = (
        df.select(*COMPETITION_KEY, F.lit(model), column, F.lit(check)).toDF(
            *COMPETITION_KEY, *CHECK_KEYS
        )
        for model, constraints in suite.items()
        for check, column, df in _iter_violations(models[model], constraints, models)
    )
    return (
        union_all(violations)
        .groupBy(*COMPETITION_KEY, *CHECK_KEYS)
        .agg(F.count("*").alias("failures"))
    )


def competition_verdicts(raw: DataFrame, failures: DataFrame) -> DataFrame:
    """Return ``passed``, ``failures`` and ``failed_checks`` for each competition in ``raw``."""
    labelled_failures = failures.withColumn(
        "check", F.format_string("%s.%s %s", *CHECK_KEYS)
    )
    return (
        union_all(
            [
                raw.select(*COMPETITION_KEY, F.lit(0).alias("failures")),
                labelled_failures,
            ]
        )
        .groupBy(COMPETITION_KEY)
        .agg(
            (F.sum("failures") == 0).alias("passed"),
            F.sum("failures").alias("failures"),
            F.array_join(F.sort_array(F.collect_list("check")), ", ").alias(
                "failed_checks"
            ),
        )
    )


def summarise_checks(failures: DataFrame, suite: Suite = SUITE) -> DataFrame:
    """Count failures and failing competitions for every check, including those that passed."""
    check_structs = [
        F.struct(
            *[
                F.lit(value).alias(name)
                for name, value in zip(CHECK_KEYS, (model, column, check))
            ]
        )
        for model, constraints in suite.items()
        for check, columns in vars(constraints).items()
        for column in columns
    ]
    all_checks = failures.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*check_structs)), F.lit(0).alias("failures")
    )
    return (
        union_all([failures, all_checks])
        .groupBy(CHECK_KEYS)
        .agg(
            F.sum("failures").alias("failures"),
            F.count("competition_id").alias("competitions"),
        )
    )


def _iter_violations(
    df: DataFrame, constraints: Constraints, models: Mapping[str, DataFrame]
) -> Iterator[tuple[str, Column, DataFrame]]:
    """Yield (check type, column name, violating rows) for a model's constraints."""
    if constraints.not_null:
        yield "not_null", F.col("column_name"), checks.find_null_values(
            df, constraints.not_null
        )
    for column in constraints.unique:
        yield "unique", F.lit(column), checks.find_duplicate_values(
            df, column, COMPETITION_KEY
        )
    for column, accepted_values in constraints.accepted_values.items():
        invalid_values = checks.find_unaccepted_values(
            df, column, accepted_values, COMPETITION_KEY
        )
        yield "accepted_values", F.lit(column), invalid_values
    for column, parent in constraints.relationships.items():
        orphans = checks.find_orphan_rows(
            df, models[parent], [*COMPETITION_KEY, column]
        )
        yield "relationships", F.lit(column), orphans
