"""DuckDB SQL for the staging and intermediate models.

Constants that end in ``_CTES`` are fragments of a WITH clause, shared among the SQL modules.
"""


def parse_int_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a 32-bit integer."""
    return (
        f"if(regexp_full_match({expr}, '-?[0-9]+'), try_cast({expr} AS INTEGER), NULL)"
    )


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a YYYY-MM-DD string expression as a date."""
    is_iso = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"if({is_iso}, try_cast({expr} AS DATE), NULL)"


def parse_minute_sql(expr: str) -> str:
    """Return SQL that extracts the leading minute, e.g. 90 from ``90+3``."""
    return f"try_cast(regexp_extract({expr}, '^[0-9]+') AS INTEGER)"


def parse_stoppage_sql(expr: str) -> str:
    """Return SQL that extracts the trailing stoppage-time offset, e.g. 3 from ``90+3``."""
    return f"try_cast(regexp_extract({expr}, '[+]([0-9]+)$', 1) AS INTEGER)"


_SCORE_COLUMNS_SQL = ", ".join(
    parse_int_sql(f"(item ->> '$.score.{period}[{side - 1}]')")
    + f" AS score{side}_{period}"
    for period in ("ft", "et", "p")
    for side in (1, 2)
)

# Parse `documents` (competition_id, year, payload) into `tournaments`, `matches` and `goals`.
STAGING_CTES = f"""
parsed AS (
    SELECT competition_id, year, if(json_valid(payload), payload, NULL)::JSON AS doc FROM documents
),
tournaments AS (
    SELECT competition_id, year, ifnull(doc ->> '$.name', concat('World Cup ', year)) AS name
    FROM parsed
),
match_items AS (
    SELECT competition_id, year, item, place,
           ifnull({parse_int_sql("(item ->> '$.num')")}, place)::BIGINT AS match_id
    FROM parsed, unnest(doc -> '$.matches[*]') WITH ORDINALITY AS element(item, place)
),
placed_matches AS (
    SELECT competition_id, year, match_id, concat_ws('-', year, match_id) AS match_key,
           item ->> '$.round' AS round,
           if((item ->> '$.group') IS NULL, 'knockout', 'group') AS stage,
           item ->> '$.group' AS match_group, {parse_date_sql("(item ->> '$.date')")} AS match_date,
           item ->> '$.team1' AS team1, item ->> '$.team2' AS team2, {_SCORE_COLUMNS_SQL},
           json_type(item, '$.score') IS NOT DISTINCT FROM 'OBJECT' AS played, place
    FROM match_items
),
matches AS (SELECT * EXCLUDE (place) FROM placed_matches),
goal_items AS (
    SELECT competition_id, year, match_id, 1 AS side, item ->> '$.team1' AS team, goal, goal_index
    FROM match_items, unnest(item -> '$.goals1[*]') WITH ORDINALITY AS element(goal, goal_index)
    UNION ALL
    SELECT competition_id, year, match_id, 2, item ->> '$.team2', goal, goal_index
    FROM match_items, unnest(item -> '$.goals2[*]') WITH ORDINALITY AS element(goal, goal_index)
),
goals AS (
    SELECT competition_id, year, match_id, concat_ws('-', year, match_id) AS match_key,
           concat_ws('-', year, match_id, side, goal_index) AS goal_key, team,
           goal ->> '$.name' AS scorer, goal ->> '$.minute' AS minute_raw,
           {parse_minute_sql("minute_raw")} AS minute, {parse_stoppage_sql("minute_raw")} AS stoppage_offset,
           (goal ->> '$.penalty') IS NOT DISTINCT FROM 'true' AS is_penalty,
           (goal ->> '$.owngoal') IS NOT DISTINCT FROM 'true' AS is_owngoal
    FROM goal_items
)"""

RAW_STAGING_CTES = f"documents AS (FROM raw_payloads), {STAGING_CTES}"

# Derive `sides` (full-time result per team) and `outcomes` (final result per match) from `matches`.
RESULT_CTES = """
sides AS (
    SELECT *, goals_for::BIGINT - goals_against AS margin,
           ['loss', 'draw', 'win'][2 + ifnull(sign(margin), 0)] AS result,
           [0, 1, if(year >= 1994, 3, 2)][2 + ifnull(sign(margin), 0)] AS points
    FROM (
        SELECT *, unnest([team1, team2]) AS team, unnest([team2, team1]) AS opponent,
               unnest([score1_ft, score2_ft]) AS goals_for,
               unnest([score2_ft, score1_ft]) AS goals_against
        FROM matches WHERE played
    )
),
outcomes AS (
    SELECT *, ifnull(score1_et, score1_ft) AS goals1, ifnull(score2_et, score2_ft) AS goals2,
           goals1::BIGINT + goals2 AS both_goals,
           ifnull(score1_p <> score2_p, false) AS by_shootout,
           sign(if(by_shootout, score1_p::BIGINT - score2_p, goals1::BIGINT - goals2)) AS lead,
           CASE lead WHEN 1 THEN team1 WHEN -1 THEN team2 END AS winner,
           CASE lead WHEN 1 THEN team2 WHEN -1 THEN team1 END AS loser,
           if(score1_p IS NULL, if(score1_et IS NULL, 'full time', 'extra time'), 'penalties')
               AS decided_by
    FROM matches WHERE played
)"""

FEED_CTES = f"matches AS (FROM match_rows), goals AS (FROM goal_rows), {RESULT_CTES}"

CURRENT_CTES = """
current_matches AS (
    SELECT DISTINCT ON (competition_id, year, match_id) * FROM match_rows ORDER BY record_id DESC
),
current_goals AS (
    SELECT DISTINCT ON (competition_id, year, match_id, side, goal_index) *
    FROM goal_rows WHERE match_id IS NOT NULL ORDER BY record_id DESC
)"""

VALID_RESULT_CTES = f"""{CURRENT_CTES},
matches AS (
    FROM current_matches
    WHERE played AND team1 <> team2 AND score1_ft IS NOT NULL AND score2_ft IS NOT NULL
),
{RESULT_CTES}"""

STG_TOURNAMENTS = f"WITH {RAW_STAGING_CTES} SELECT * FROM tournaments"

STG_MATCHES = f"WITH {RAW_STAGING_CTES} SELECT * FROM matches"

STG_GOALS = f"WITH {RAW_STAGING_CTES} SELECT * FROM goals"

TEAM_MATCH_RESULTS = f"""
WITH {FEED_CTES}
SELECT competition_id, year, match_id, concat_ws('-', year, match_id) AS match_key, stage,
       match_group, match_date, team, opponent, goals_for, goals_against, result, points
FROM sides
"""

MATCH_OUTCOMES = f"""
WITH {FEED_CTES}
SELECT competition_id, year, match_id, concat_ws('-', year, match_id) AS match_key, stage,
       match_group, round, match_date, team1, team2, goals1, goals2, winner, loser, decided_by
FROM outcomes
"""
