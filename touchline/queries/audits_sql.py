"""DuckDB reference SQL for the feed and document audits."""

from touchline.queries.history_sql import SNAPSHOT_CTES
from touchline.queries.staging_sql import (
    CURRENT_CTES,
    FEED_CTES,
    RESULT_CTES,
    RAW_STAGING_CTES,
    parse_date_sql,
    parse_int_sql,
    parse_minute_sql,
)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, '{column}' AS column_name, record_id, competition_id, year,
           count(*) AS copies
    FROM {model} WHERE {column} IS NULL GROUP BY ALL"""
    for model, column in [
        ("match_rows", "team1"),
        ("match_rows", "team2"),
        ("match_rows", "stage"),
        ("goal_rows", "match_id"),
        ("goal_rows", "scorer"),
    ]
)

CHECK_UNIQUE = """
SELECT model, competition_id, key_value, count(*) AS occurrences,
       count(DISTINCT record_id) AS records
FROM (
    SELECT 'match_rows' AS model, competition_id, record_id,
           concat_ws('-', year, match_id) AS key_value
    FROM match_rows
    UNION ALL
    SELECT 'goal_rows', competition_id, record_id, concat_ws('-', year, match_id, side, goal_index)
    FROM goal_rows WHERE match_id IS NOT NULL
)
GROUP BY ALL HAVING occurrences > 1
"""

CHECK_ACCEPTED_VALUES = """
SELECT stage, count(*) AS occurrences, count(DISTINCT (competition_id, year)) AS editions
FROM match_rows WHERE stage NOT IN ('group', 'knockout') GROUP BY stage
"""

CHECK_RELATIONSHIPS = """
SELECT record_id, competition_id, year, match_id, team, scorer
FROM goal_rows ANTI JOIN match_rows USING (competition_id, year, match_id)
WHERE match_id IS NOT NULL
"""

CLEAN_MATCH_ROWS = """
WITH records AS (
    SELECT *, record_id = max(record_id) OVER (PARTITION BY competition_id, year, match_id) AS last,
           CASE WHEN team1 IS NULL OR team2 IS NULL THEN 'missing team'
                WHEN stage IS NULL THEN 'missing stage'
                WHEN stage NOT IN ('group', 'knockout') THEN 'unknown stage' END AS fault
    FROM (SELECT *, count(*) AS copies FROM match_rows GROUP BY ALL)
)
SELECT record_id, competition_id, year, match_id, copies,
       if(last, if(fault IS NULL, 'kept', 'quarantined'), 'superseded') AS disposition,
       if(last, fault, NULL) AS reason
FROM records
"""

GOAL_COVERAGE = f"""
WITH {CURRENT_CTES}, matches AS (FROM current_matches), {RESULT_CTES},
compared AS (
    SELECT competition_id, year, match_id, goals1, goals2, both_goals,
           count(*) FILTER (side = 1) AS listed1, count(*) FILTER (side = 2) AS listed2
    FROM outcomes LEFT JOIN current_goals USING (competition_id, year, match_id)
    WHERE both_goals IS NOT NULL GROUP BY ALL
)
SELECT competition_id, year, count(*) AS matches, sum(both_goals)::BIGINT AS scored_goals,
       sum(listed1 + listed2)::BIGINT AS listed_goals,
       count(*) FILTER (listed1 = goals1 AND listed2 = goals2) AS complete_matches,
       count(*) FILTER (listed1 > goals1 OR listed2 > goals2) AS excess_matches,
       CASE WHEN complete_matches = count(*) THEN 'complete' WHEN listed_goals = 0 THEN 'none'
            ELSE 'partial' END AS coverage
FROM compared GROUP BY competition_id, year
"""

IMPOSSIBLE_SCORES = " UNION ".join(
    f"""
    SELECT record_id, '{rule}' AS rule, competition_id, year, match_id
    FROM match_rows WHERE {condition}"""
    for rule, condition in {
        "played without score": "played AND score1_ft IS NULL AND score2_ft IS NULL",
        "score without play": """NOT played AND
            list_count([score1_ft, score2_ft, score1_et, score2_et, score1_p, score2_p]) > 0""",
        "half a pair": """1 IN (list_count([score1_ft, score2_ft]),
            list_count([score1_et, score2_et]), list_count([score1_p, score2_p]))""",
        "extra time below full time": "score1_et < score1_ft OR score2_et < score2_ft",
        "level shoot-out": "score1_p = score2_p",
        "needless shoot-out": """list_count([score1_p, score2_p]) > 0
            AND ifnull(score1_et, score1_ft) <> ifnull(score2_et, score2_ft)""",
        "same team": "team1 = team2",
    }.items()
)

FIXTURE_CLASHES = f"""
WITH {CURRENT_CTES}
SELECT team, match_date, count(DISTINCT record_id) AS matches, min(record_id) AS first_record_id,
       max(record_id) AS last_record_id, count(DISTINCT competition_id) > 1 AS across_competitions
FROM (SELECT *, unnest([team1, team2]) AS team FROM current_matches WHERE played)
WHERE team IS NOT NULL AND match_date IS NOT NULL GROUP BY ALL HAVING matches > 1
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {SNAPSHOT_CTES},
items AS (SELECT competition_id, year, unnest(body::JSON -> '$.matches[*]') AS item FROM accepted),
objects AS (
    SELECT competition_id, year, 'document' AS level, body::JSON AS object FROM accepted
    UNION ALL SELECT competition_id, year, 'match', item FROM items
    UNION ALL SELECT competition_id, year, 'score', item -> '$.score' FROM items
    UNION ALL SELECT competition_id, year, 'goal', unnest(item -> '$.goals1[*]') FROM items
    UNION ALL SELECT competition_id, year, 'goal', unnest(item -> '$.goals2[*]') FROM items
),
members AS (
    SELECT competition_id, year, level, unnest(json_keys(object)) AS key_name,
           unnest(json_type(object, '$.*')) AS type
    FROM objects WHERE json_type(object) = 'OBJECT'
)
SELECT year, level, key_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
            ELSE 'number' END AS json_type,
       count(*) AS occurrences, count(DISTINCT competition_id) AS editions
FROM members GROUP BY ALL
"""

UNREADABLE_VALUES = f"""
WITH {RAW_STAGING_CTES},
source_values AS (
    SELECT competition_id, year, unnest(['num', 'date']) AS field,
           unnest(item ->> ['$.num', '$.date']) AS raw_value
    FROM match_items
    UNION ALL
    SELECT competition_id, year, 'score',
           unnest(item ->> ['$.score.ft[0]', '$.score.ft[1]', '$.score.et[0]', '$.score.et[1]',
                            '$.score.p[0]', '$.score.p[1]'])
    FROM match_items
    UNION ALL
    SELECT competition_id, year, unnest(['minute', 'penalty', 'owngoal']),
           unnest(goal ->> ['$.minute', '$.penalty', '$.owngoal'])
    FROM goal_items
)
SELECT field, raw_value, count(*) AS occurrences, count(DISTINCT (competition_id, year)) AS editions
FROM source_values
WHERE raw_value IS NOT NULL AND CASE
    WHEN field IN ('num', 'score') THEN {parse_int_sql("raw_value")} IS NULL
    WHEN field = 'date' THEN {parse_date_sql("raw_value")} IS NULL
    WHEN field = 'minute' THEN {parse_minute_sql("raw_value")} IS NULL
    ELSE raw_value NOT IN ('true', 'false') END
GROUP BY ALL
"""

# DuckDB's built-in edit distance counts bytes, so check for at most one code point edit manually.
TEAM_NAME_VARIANTS = f"""
WITH {FEED_CTES},
names AS (
    SELECT competition_id, team AS name, lower(trim(team, ' ')) AS plain, count(*) AS uses
    FROM sides WHERE team IS NOT NULL GROUP BY ALL
)
SELECT competition_id, a.name AS name_a, b.name AS name_b,
       (a.plain <> b.plain)::INTEGER AS distance, a.uses AS uses_a, b.uses AS uses_b
FROM names a JOIN names b USING (competition_id)
WHERE a.name < b.name AND abs(length(a.plain) - length(b.plain)) <= 1 AND list_bool_or([
    left(a.plain, i) = left(b.plain, i) AND (
        substr(a.plain, i + 2) IN (substr(b.plain, i + 1), substr(b.plain, i + 2))
        OR substr(a.plain, i + 1) = substr(b.plain, i + 2)
    )
    FOR i IN range(length(a.plain) + 1)
])
"""
