"""DuckDB SQL for the final state of the streaming jobs."""

from touchline.queries.history_sql import SNAPSHOT_CTES
from touchline.queries.marts_sql import DOCUMENT_MART_CTES, MART_CTES
from touchline.queries.staging_sql import CURRENT_CTES, RESULT_CTES

_CURRENT_MART_CTES = f"""
{CURRENT_CTES}, matches AS (FROM current_matches), goals AS (FROM current_goals),
{RESULT_CTES}, {MART_CTES}"""

STREAM_REFRESH = f"""
WITH {SNAPSHOT_CTES}
SELECT competition_id, year, snapshot_id, fetched_at, strlen(body) AS payload_bytes,
       match_count AS matches
FROM candidates
"""

STREAM_MART_REFRESH = f"""
WITH {SNAPSHOT_CTES}, documents AS (FROM merged), {DOCUMENT_MART_CTES} SELECT * FROM scoring_trends
"""

STREAM_SOURCE_HEALTH = f"""
WITH {SNAPSHOT_CTES}
SELECT window_start, window_start + INTERVAL 3 DAYS AS window_end, count(*) AS downloads,
       count(*) FILTER (verdict = 'unreachable') AS unreachable,
       count(*) FILTER (verdict = 'invalid json') AS invalid_json,
       count(*) FILTER (verdict = 'no matches') AS no_matches,
       (unreachable + invalid_json + no_matches) / count(*) AS failure_rate
FROM (SELECT verdict, fetched_at::DATE - to_days(unnest([0, 1, 2])) AS window_start FROM downloads)
GROUP BY window_start
"""

STREAM_CURRENT_MATCHES = f"""
WITH {CURRENT_CTES}
SELECT competition_id, year, match_id, * EXCLUDE (competition_id, year, match_id)
FROM current_matches
"""

STREAM_STANDINGS = f"WITH {_CURRENT_MART_CTES} SELECT * FROM standings"

STREAM_TOP_SCORERS = f"""
WITH {_CURRENT_MART_CTES}
SELECT competition_id, year, scorer_rank, * EXCLUDE (competition_id, year, scorer_rank)
FROM top_scorers WHERE scorer_rank <= 10
"""

STREAM_GOAL_MATCHING = """
SELECT goal.record_id AS goal_record_id, report.record_id AS match_record_id,
       goal.competition_id, goal.year, goal.match_id, if(side = 1, team2, team1) AS opponent,
       epoch(date_trunc('second', goal.reported_at) - date_trunc('second', report.reported_at))
           ::BIGINT AS lag_seconds
FROM (SELECT DISTINCT * FROM goal_rows) goal
LEFT JOIN (SELECT DISTINCT * FROM match_rows WHERE played) report
    ON goal.competition_id = report.competition_id AND goal.year = report.year
    AND goal.match_id = report.match_id
    AND abs(epoch_us(goal.reported_at) - epoch_us(report.reported_at)) <= 3600000000
"""
