"""Keys and declared schemas of the input tables, the source documents and the marts."""

COMPETITION_KEY = ["competition_id"]
EDITION_KEY = [*COMPETITION_KEY, "year"]
GROUP = [*EDITION_KEY, "match_group"]
MATCH_KEY = [*EDITION_KEY, "match_id"]
GOAL_KEY = [*MATCH_KEY, "side", "goal_index"]

SIDES = (1, 2)
STAGES = ("group", "knockout")
# Score pairs: at full time, after extra time (cumulative) and in the shoot-out.
PERIODS = ("ft", "et", "p")
SCORE_COLUMNS = [f"score{side}_{period}" for period in PERIODS for side in SIDES]

INPUT_SCHEMAS = {
    "expected_editions": "competition_id bigint, year int",
    "source_snapshots": """
        snapshot_id bigint, competition_id bigint, year int, fetched_at timestamp_ntz,
        body string""",
    "raw_payloads": "competition_id bigint, year int, fetched_at timestamp_ntz, payload string",
    "match_rows": """
        record_id bigint, competition_id bigint, year int, match_id bigint, round string,
        stage string, match_group string, match_date date, team1 string, team2 string,
        score1_ft int, score2_ft int, score1_et int, score2_et int, score1_p int, score2_p int,
        played boolean, reported_at timestamp_ntz""",
    "goal_rows": """
        record_id bigint, competition_id bigint, year int, match_id bigint, side int,
        goal_index int, team string, scorer string, minute_raw string, is_penalty boolean,
        is_owngoal boolean, reported_at timestamp_ntz""",
}

# Leaf fields are read as strings and cast later, because the source's types are inconsistent:
# a minute is 45 in one year and "45+3" in the next.
_GOAL_ARRAY_TYPE = (
    "array<struct<name: string, minute: string, penalty: string, owngoal: string>>"
)
_SIDE_FIELDS = "num: string, team1: string, team2: string"
_GOAL_FIELDS = f"goals1: {_GOAL_ARRAY_TYPE}, goals2: {_GOAL_ARRAY_TYPE}"
_RESULT_FIELDS = """
    round: string, group: string, date: string,
    score: struct<ft: array<string>, et: array<string>, p: array<string>>"""

DOCUMENT_MATCHES_SCHEMA = (
    f"array<struct<{_SIDE_FIELDS}, {_RESULT_FIELDS}, {_GOAL_FIELDS}>>"
)
# Pruned schemas for the same array, so jobs can skip parsing fields they do not use.
DOCUMENT_RESULTS_SCHEMA = f"array<struct<{_SIDE_FIELDS}, {_RESULT_FIELDS}>>"
DOCUMENT_GOALS_SCHEMA = f"array<struct<{_SIDE_FIELDS}, {_GOAL_FIELDS}>>"

MART_SCHEMAS = {
    "standings": """
        competition_id bigint, year int, match_group string, team string, played bigint,
        won bigint, drawn bigint, lost bigint, goals_for bigint, goals_against bigint,
        goal_difference bigint, points bigint, position bigint""",
    "top_scorers": """
        competition_id bigint, year int, player string, team string, goals bigint,
        scorer_rank bigint""",
    "scoring_trends": """
        competition_id bigint, year int, matches bigint, total_goals bigint,
        goals_per_match double, draws bigint, draw_rate double, decided_in_extra_time bigint,
        decided_on_penalties bigint""",
    "knockout_upsets": """
        competition_id bigint, year int, round string, match_date date, winner string,
        loser string, score string, decided_by string, winner_group_points bigint,
        loser_group_points bigint, winner_group_gd bigint, loser_group_gd bigint,
        points_gap bigint""",
    "team_records": """
        competition_id bigint, team string, tournaments bigint, first_year int, last_year int,
        played bigint, won bigint, drawn bigint, lost bigint, goals_for bigint,
        goals_against bigint, win_rate double""",
}
