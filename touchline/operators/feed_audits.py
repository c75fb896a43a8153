"""Audits of the match and goal feeds for data quality issues that silently distort the marts."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import rules
from touchline.functions.labels import goal_key, match_key
from touchline.operators import checks
from touchline.operators.combine import union_all
from touchline.operators.feeds import current_matches
from touchline.operators.results import with_outcome
from touchline.schemas import (
    COMPETITION_KEY,
    EDITION_KEY,
    GOAL_KEY,
    MATCH_KEY,
    PERIODS,
    SCORE_COLUMNS,
    SIDES,
    STAGES,
)

KEPT = "kept"
QUARANTINED = "quarantined"
SUPERSEDED = "superseded"


def find_incomplete_records(match_rows: DataFrame, goal_rows: DataFrame) -> DataFrame:
    """Return one row per record and null required column, with the record's copy count."""
    nulls_by_model = {
        "match_rows": checks.find_null_values(match_rows, ["team1", "team2", "stage"]),
        "goal_rows": checks.find_null_values(goal_rows, ["match_id", "scorer"]),
    }
    keys = ["model", "column_name", "record_id", *EDITION_KEY]
    violations = union_all(
        df.withColumn("model", F.lit(model)) for model, df in nulls_by_model.items()
    )
    return violations.groupBy(keys).agg(F.count("*").alias("copies"))


def find_duplicate_keys(match_rows: DataFrame, goal_rows: DataFrame) -> DataFrame:
    """Find duplicate match and goal keys. A single distinct record indicates a redelivery."""

    # Group by the numeric keys and format only the violations to keep strings out of the shuffle.
    def find_duplicates(
        model: str, df: DataFrame, key_columns: list[str], key_label: Column
    ) -> DataFrame:
        other_keys = [column for column in key_columns if column != "match_id"]
        record_count = F.count_distinct("record_id").alias("records")
        return checks.find_duplicate_values(
            df, "match_id", other_keys, [record_count]
        ).select(
            F.lit(model).alias("model"),
            *COMPETITION_KEY,
            key_label.alias("key_value"),
            "occurrences",
            "records",
        )

    match_duplicates = find_duplicates("match_rows", match_rows, MATCH_KEY, match_key())
    return match_duplicates.unionByName(
        find_duplicates("goal_rows", goal_rows, GOAL_KEY, goal_key())
    )


def find_unknown_stages(match_rows: DataFrame) -> DataFrame:
    """Find stages other than group and knockout, with their row and edition counts."""
    edition_count = F.count_distinct(*EDITION_KEY).alias("editions")
    return checks.find_unaccepted_values(
        match_rows, "stage", STAGES, measures=[edition_count]
    )


def find_orphan_goals(goal_rows: DataFrame, match_rows: DataFrame) -> DataFrame:
    """Find goal rows that reference a match missing from the match feed."""
    orphans = checks.find_orphan_rows(goal_rows, match_rows, MATCH_KEY)
    return orphans.select("record_id", *MATCH_KEY, "team", "scorer")


def quarantine_reason() -> Column:
    """Return the reason a match row fails validation, or null if it is valid."""
    stage = F.col("stage")
    return (
        F.when(F.col("team1").isNull() | F.col("team2").isNull(), "missing team")
        .when(stage.isNull(), "missing stage")
        .when(~stage.isin(*STAGES), "unknown stage")
    )


def record_dispositions(
    match_rows: DataFrame, valid_rows: DataFrame, quarantined_rows: DataFrame
) -> DataFrame:
    """Label each feed record as kept, quarantined or, if it is in neither output, superseded."""
    dispositions = union_all(
        [
            valid_rows.select("record_id", F.lit(KEPT).alias("disposition")),
            quarantined_rows.select(
                "record_id", F.lit(QUARANTINED).alias("disposition"), "reason"
            ),
        ]
    )
    # Rows that share a record id are duplicates, so the match key can come from any of them.
    records = match_rows.groupBy("record_id").agg(
        *[F.min(key).alias(key) for key in MATCH_KEY], F.count("*").alias("copies")
    )
    return records.join(dispositions, "record_id", "left").fillna(
        SUPERSEDED, "disposition"
    )


def impossible_scores(match_rows: DataFrame) -> DataFrame:
    """Return one row per record and violated score consistency rule."""

    def score(side: int, period: str) -> Column:
        return F.col(f"score{side}_{period}")

    def any_not_null(*columns: str) -> Column:
        return F.coalesce(*columns).isNotNull()

    played = F.col("played")
    incomplete_pairs = [
        score(1, period).isNull() != score(2, period).isNull() for period in PERIODS
    ]
    score_decreases = [score(side, "et") < score(side, "ft") for side in SIDES]
    won_on_goals = rules.match_goals(1) != rules.match_goals(2)
    violation_conditions = {
        "played without score": played & ~any_not_null("score1_ft", "score2_ft"),
        "score without play": ~played & any_not_null(*SCORE_COLUMNS),
        "half a pair": reduce(or_, incomplete_pairs),
        "extra time below full time": reduce(or_, score_decreases),
        "level shoot-out": score(1, "p") == score(2, "p"),
        "needless shoot-out": any_not_null("score1_p", "score2_p") & won_on_goals,
        "same team": F.col("team1") == F.col("team2"),
    }
    violations = checks.find_rule_violations(match_rows, violation_conditions, "rule")
    return violations.select("record_id", "rule", *MATCH_KEY).distinct()


def fixture_clashes(match_rows: DataFrame) -> DataFrame:
    """Find dates on which a team played more than one current match, across all competitions."""
    return (
        current_matches(match_rows)
        .filter("played")
        .withColumn("team", F.explode(F.array_distinct(F.array("team1", "team2"))))
        .dropna(subset=["team", "match_date"])
        .groupBy("team", "match_date")
        .agg(
            F.count("*").alias("matches"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
            (F.min("competition_id") != F.max("competition_id")).alias(
                "across_competitions"
            ),
        )
        .filter(F.col("matches") > 1)
    )


def goal_coverage(match_rows: DataFrame, goal_rows: DataFrame) -> DataFrame:
    """Reconcile goal events against match scores and report the coverage of each edition."""
    goal_counts = (
        goal_rows.select(GOAL_KEY)
        .distinct()
        .groupBy(MATCH_KEY)
        .agg(
            *[
                F.count_if(F.col("side") == side).alias(f"listed{side}")
                for side in SIDES
            ]
        )
    )
    matches = (
        with_outcome(current_matches(match_rows))
        .filter(rules.total_goals().isNotNull())
        .join(goal_counts, MATCH_KEY, "left")
        .fillna(0, ["listed1", "listed2"])
    )
    surplus1, surplus2 = (
        F.col(f"listed{side}") - F.col(f"goals{side}") for side in SIDES
    )
    editions = matches.groupBy(EDITION_KEY).agg(
        F.count("*").alias("matches"),
        F.sum(rules.total_goals()).alias("scored_goals"),
        F.sum(F.col("listed1") + F.col("listed2")).alias("listed_goals"),
        F.count_if((surplus1 == 0) & (surplus2 == 0)).alias("complete_matches"),
        F.count_if((surplus1 > 0) | (surplus2 > 0)).alias("excess_matches"),
    )
    coverage = (
        F.when(F.col("complete_matches") == F.col("matches"), "complete")
        .when(F.col("listed_goals") == 0, "none")
        .otherwise("partial")
    )
    return editions.withColumn("coverage", coverage)
