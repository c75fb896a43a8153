"""Parse raw JSON documents into typed tournament, match and goal rows.

The input is always a raw table with an edition key and a ``payload``. Where supported,
``passthrough_cols`` lists extra columns to keep, such as a document's snapshot id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import parsing
from touchline.functions.documents import allow_duplicate_keys, read_document
from touchline.functions.labels import goal_key, match_key
from touchline.operators.results import explode_sides
from touchline.schemas import (
    DOCUMENT_GOALS_SCHEMA,
    DOCUMENT_MATCHES_SCHEMA,
    DOCUMENT_RESULTS_SCHEMA,
    EDITION_KEY,
    MATCH_KEY,
    PERIODS,
    SIDES,
)
from touchline.sources.scratch import materialize

# A missing tournament name defaults to this prefix followed by the year.
DEFAULT_NAME_PREFIX = "World Cup "


def stage_tournaments(raw: DataFrame) -> DataFrame:
    """Return one row per edition with its tournament name."""
    name = read_document(F.col("payload"), "string", key="name")
    default_name = F.concat(F.lit(DEFAULT_NAME_PREFIX), F.col("year").cast("string"))
    return allow_duplicate_keys(raw).select(
        *EDITION_KEY, F.coalesce(name, default_name).alias("name")
    )


def stage_matches(raw: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Return one typed row per match, played or not. Pass through ``place`` for its array position."""
    return _to_typed_matches(
        explode_matches(raw, DOCUMENT_RESULTS_SCHEMA), passthrough_cols
    )


def stage_goals(raw: DataFrame) -> DataFrame:
    """Return one typed row per goal event. Own goals are attributed to the team they count for."""
    return _to_typed_goals(explode_matches(raw, DOCUMENT_GOALS_SCHEMA))


def stage_for_reuse(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return staged matches and goals, parsed once and materialized for reuse across models."""
    goal_cols = ["goals1", "goals2"]
    staged = materialize(
        _to_typed_matches(explode_matches(raw, DOCUMENT_MATCHES_SCHEMA), goal_cols)
    )
    return staged.drop(*goal_cols), _to_typed_goals(staged)


def explode_matches(raw: DataFrame, schema: str) -> DataFrame:
    """Explode ``matches`` into rows of string fields, adding a 1-based ``place`` and a ``match_id``.

    ``match_id`` is the match number, falling back to the array position. The two can collide;
    duplicates are kept so that the uniqueness check reports them.
    """
    matches = read_document(F.col("payload"), schema, key="matches")
    position = F.col("_index").cast("bigint") + 1
    return (
        allow_duplicate_keys(raw)
        .select("*", F.posexplode(matches).alias("_index", "_match"))
        .select("*", "_match.*", position.alias("place"))
        .withColumn("match_id", F.coalesce(parsing.parse_int(F.col("num")), "place"))
        .drop("payload", "_index", "_match")
    )


def _to_typed_matches(matches: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    score_cols = [
        parsing.parse_int(F.get(f"score.{period}", side - 1)).alias(
            f"score{side}_{period}"
        )
        for period in PERIODS
        for side in SIDES
    ]
    return matches.select(
        *MATCH_KEY,
        match_key().alias("match_key"),
        "round",
        F.when(F.col("group").isNull(), "knockout").otherwise("group").alias("stage"),
        F.col("group").alias("match_group"),
        parsing.parse_date(F.col("date")).alias("match_date"),
        "team1",
        "team2",
        *score_cols,
        F.col("score").isNotNull().alias("played"),
        *passthrough_cols,
    )


def _to_typed_goals(matches: DataFrame) -> DataFrame:
    goal = F.col("goal")
    goals = (
        explode_sides(matches, goals=("goals1", "goals2"))
        .select("*", F.posexplode("goals").alias("_index", "goal"))
        .withColumn("goal_index", F.col("_index") + 1)
    )
    return goals.select(
        *MATCH_KEY,
        match_key().alias("match_key"),
        goal_key().alias("goal_key"),
        "team",
        goal["name"].alias("scorer"),
        goal["minute"].alias("minute_raw"),
        parsing.parse_minute(goal["minute"]).alias("minute"),
        parsing.parse_stoppage(goal["minute"]).alias("stoppage_offset"),
        parsing.parse_flag(goal["penalty"]).eqNullSafe(True).alias("is_penalty"),
        parsing.parse_flag(goal["owngoal"]).eqNullSafe(True).alias("is_owngoal"),
    )
