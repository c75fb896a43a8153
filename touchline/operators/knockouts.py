"""Knockout stage analysis: underdogs, fixture placeholder resolution and elimination chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import rules
from touchline.functions.rules import ERA_POINTS
from touchline.operators.graphs import find_terminal_nodes
from touchline.operators.marts import standings
from touchline.operators.ordered import (
    Order,
    with_running_aggregates,
    magnitude_bucket,
    running_min,
)
from touchline.operators.results import (
    explode_full_time_sides,
    filter_group_stage,
    get_knockout_wins,
    explode_sides,
)
from touchline.schemas import EDITION_KEY, GROUP, MATCH_KEY
from touchline.sources.scratch import materialize

# "W25" stands for the winner of match 25 and "L25" for its loser.
MATCH_PLACEHOLDER_PATTERN = r"\A[WL][0-9]{1,18}\z"
# "1A" stands for the winner of Group A and "2A" for its runner-up.
GROUP_PLACEHOLDER_PATTERN = r"\A[12][0-9A-Z]+\z"


def aggregate_group_records(matches: DataFrame) -> DataFrame:
    """Aggregate each team's group-stage record per edition, across all its groups."""
    return (
        explode_full_time_sides(filter_group_stage(matches))
        .groupBy(*EDITION_KEY, "team")
        .agg(
            F.count("*").alias("played"),
            F.sum("points").alias("points"),
            F.sum("margin").alias("goal_difference"),
        )
    )


def get_underdog_matches(matches: DataFrame, group_records: DataFrame) -> DataFrame:
    """Return the decided knockout matches between teams with different ``group_records``."""
    joined = get_knockout_wins(matches)
    for role in ("winner", "loser"):
        record = F.struct("points", "goal_difference").alias(f"{role}_record")
        role_records = group_records.select(
            *EDITION_KEY, F.col("team").alias(role), record
        )
        joined = joined.join(role_records, [*EDITION_KEY, role])
    winner_record = F.col("winner_record")
    loser_record = F.col("loser_record")
    is_upset = winner_record < loser_record
    return joined.filter(winner_record != loser_record).select(
        *MATCH_KEY,
        F.when(is_upset, F.col("winner")).otherwise(F.col("loser")).alias("underdog"),
        F.when(is_upset, F.col("loser")).otherwise(F.col("winner")).alias("favourite"),
        F.abs(winner_record["points"] - loser_record["points"]).alias("points_gap"),
        is_upset.alias("upset"),
    )


def upset_rates(matches: DataFrame) -> DataFrame:
    """Compute the underdog win rate in decided knockout matches, by era and group points gap."""
    era = F.when(F.col("year") < ERA_POINTS.change_year, "two points").otherwise(
        "three points"
    )
    return (
        get_underdog_matches(matches, materialize(aggregate_group_records(matches)))
        .groupBy(era.alias("era"), "points_gap")
        .agg(F.count("*").alias("matches"), F.count_if("upset").alias("upsets"))
        .withColumn("upset_rate", F.col("upsets") / F.col("matches"))
    )


def resolve_fixtures(matches: DataFrame) -> DataFrame:
    """Resolve winner and loser placeholders in the current matches to teams, where known."""
    placeholder = F.col("placeholder")
    source_id = F.substr(placeholder, F.lit(2)).try_cast("bigint")
    slots = _get_unresolved_slots(matches, MATCH_PLACEHOLDER_PATTERN).withColumn(
        "source_id", source_id
    )
    source_keys = slots.select(
        *EDITION_KEY, F.col("source_id").alias("match_id")
    ).distinct()
    source_matches = materialize(
        matches.join(source_keys, MATCH_KEY, "left_semi").select(
            *EDITION_KEY,
            F.col("match_id").alias("source_id"),
            "played",
            "team1",
            "team2",
            F.when(F.col("played"), rules.winning_side()).alias("winning_side"),
        )
    )
    winning_side = F.col("winning_side")
    status = (
        F.when(F.col("played").isNull(), "unknown match")
        .when(~F.col("played"), "waiting")
        .when(winning_side.isNull(), "undecided")
        .otherwise("resolved")
    )
    target_side = F.when(placeholder.startswith("W"), winning_side).otherwise(
        3 - winning_side
    )
    team = rules.choose_by_side(target_side, F.col("team1"), F.col("team2"))
    return slots.join(source_matches, [*EDITION_KEY, "source_id"], "left").select(
        *MATCH_KEY, "side", "placeholder", status.alias("status"), team.alias("team")
    )


def resolve_group_places(matches: DataFrame) -> DataFrame:
    """Resolve group placeholders in the current matches to teams once their group has finished."""
    placeholder = F.col("placeholder")
    slots = _get_unresolved_slots(matches, GROUP_PLACEHOLDER_PATTERN).withColumns(
        {
            "match_group": F.concat(F.lit("Group "), F.substr(placeholder, F.lit(2))),
            "position": F.substring(placeholder, 1, 1).try_cast("bigint"),
        }
    )
    group_keys = materialize(slots.select(GROUP).distinct())
    group_matches = materialize(
        filter_group_stage(matches).join(group_keys, GROUP, "left_semi")
    )
    group_progress = materialize(
        group_matches.groupBy(GROUP).agg(F.every("played").alias("finished"))
    )
    status = (
        F.when(F.col("finished").isNull(), "unknown group")
        .when(~F.col("finished"), "waiting")
        .when(F.col("team").isNull(), "undecided")
        .otherwise("resolved")
    )
    team = F.when(F.col("finished"), F.col("team"))
    return (
        slots.join(group_progress, GROUP, "left")
        .join(standings(group_matches), [*GROUP, "position"], "left")
        .select(
            *MATCH_KEY,
            "side",
            "placeholder",
            status.alias("status"),
            team.alias("team"),
        )
    )


def elimination_chains(matches: DataFrame) -> DataFrame:
    """Link each knockout win to the winner's next defeat and follow the chain to its last winner."""
    wins = get_knockout_wins(matches).select(*MATCH_KEY, "winner", "loser")
    # In descending match order, a team's next defeat is the running minimum of its lost match ids.
    team = F.col("team")
    linked_wins = with_running_aggregates(
        wins.withColumn("team", F.explode(F.array("winner", "loser"))),
        [*EDITION_KEY, "team"],
        Order([F.desc("match_id")], slices=[magnitude_bucket("match_id")]),
        next_defeat=running_min(F.when(team == F.col("loser"), F.col("match_id"))),
    ).filter(team == F.col("winner"))
    chains = find_terminal_nodes(
        linked_wins.drop("team"), EDITION_KEY, "match_id", "next_defeat"
    )
    terminal_matches = chains.filter(F.col("steps") == 0).select(
        *EDITION_KEY, "end", F.col("winner").alias("last_winner")
    )
    return chains.join(terminal_matches, [*EDITION_KEY, "end"]).select(
        *wins.columns,
        F.col("steps").alias("links"),
        F.col("end").alias("last_match_id"),
        "last_winner",
    )


def _get_unresolved_slots(matches: DataFrame, pattern: str) -> DataFrame:
    """Return the sides of unplayed matches whose team is a ``placeholder`` matching ``pattern``."""
    sides = explode_sides(matches.filter(~F.col("played"))).filter(
        F.col("team").rlike(pattern)
    )
    return materialize(
        sides.select(*MATCH_KEY, "side", F.col("team").alias("placeholder"))
    )
