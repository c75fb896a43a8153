"""The current state of the match and goal feeds, in which later records supersede earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import rules
from touchline.operators.ordered import first_per_group
from touchline.schemas import GOAL_KEY, MATCH_KEY


def current_matches(match_rows: DataFrame) -> DataFrame:
    """Deduplicate the match feed, keeping the latest record for each match."""
    return first_per_group(match_rows, MATCH_KEY, [F.desc("record_id")])


def get_settled_matches(match_rows: DataFrame) -> DataFrame:
    """Return current matches played by two different teams, with a complete full-time score."""
    return current_matches(match_rows).filter(
        rules.has_two_teams() & rules.has_full_time_score()
    )


def current_goals(goal_rows: DataFrame) -> DataFrame:
    """Return the latest record per goal. Rows with no match id cannot be keyed and are dropped."""
    keyed_goals = goal_rows.filter(F.col("match_id").isNotNull())
    return first_per_group(keyed_goals, GOAL_KEY, [F.desc("record_id")])


def exclude_own_goals(goals: DataFrame) -> DataFrame:
    """Filter out own goals, which are not credited to the scorer."""
    return goals.filter(~F.col("is_owngoal").eqNullSafe(True))
