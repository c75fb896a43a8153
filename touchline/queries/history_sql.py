"""DuckDB SQL for the download history queries."""

from touchline.queries.marts_sql import DOCUMENT_MART_CTES
from touchline.queries.staging_sql import STAGING_CTES

# Deduplicate and validate the downloads, then compute the result of the raw table upsert.
SNAPSHOT_CTES = """
downloads AS (
    SELECT *, nullif(json_array_length(if(json_valid(body), body, NULL), '$.matches'), 0)::BIGINT
                  AS match_count,
           CASE WHEN body IS NULL THEN 'unreachable' WHEN NOT json_valid(body) THEN 'invalid json'
                WHEN match_count IS NULL THEN 'no matches' ELSE 'accepted' END AS verdict
    FROM (SELECT DISTINCT * FROM source_snapshots)
),
accepted AS MATERIALIZED (FROM downloads WHERE verdict = 'accepted'),
candidates AS (
    SELECT DISTINCT ON (competition_id, year) * FROM accepted
    ORDER BY fetched_at DESC, snapshot_id DESC
),
merged AS (
    SELECT competition_id, year,
           CASE WHEN stored.payload IS NULL THEN 'inserted'
                WHEN fresh.fetched_at > stored.fetched_at THEN 'replaced' ELSE 'kept' END AS action,
           if(action = 'kept', NULL, fresh.snapshot_id) AS snapshot_id,
           if(action = 'kept', stored.fetched_at, fresh.fetched_at) AS fetched_at,
           if(action = 'kept', stored.payload, fresh.body) AS payload
    FROM raw_payloads AS stored FULL JOIN candidates AS fresh USING (competition_id, year)
)"""

MISSING_EDITIONS = f"""
WITH {SNAPSHOT_CTES}
SELECT competition_id, year, fetched_at AS stored_at, newest_at, ifnull(tries, 0) AS attempts,
       CASE WHEN listed IS NULL THEN 'unexpected'
            WHEN stored_at IS NULL THEN if(newest_at IS NULL, 'missing', 'not loaded')
            WHEN newest_at > stored_at THEN 'stale' ELSE 'current' END AS status
FROM (SELECT DISTINCT *, true AS listed FROM expected_editions)
FULL JOIN raw_payloads USING (competition_id, year)
FULL JOIN (
    SELECT competition_id, year, count(*) AS tries,
           max(fetched_at) FILTER (verdict = 'accepted') AS newest_at
    FROM downloads GROUP BY ALL
) USING (competition_id, year)
"""

DAILY_LOAD_AUDIT = f"""
WITH {SNAPSHOT_CTES},
days AS (
    SELECT fetched_at::DATE AS run_date, count(*) AS downloads,
           count(*) - count(match_count) AS rejected
    FROM downloads GROUP BY ALL
),
held AS (
    SELECT DISTINCT ON (run_date, competition_id, year)
           run_date, match_count, fetched_at::DATE = run_date AS fresh
    FROM days JOIN accepted ON fetched_at::DATE <= run_date
    ORDER BY fetched_at DESC, snapshot_id DESC
)
SELECT days.*, count(*) FILTER (fresh) AS editions_loaded,
       ifnull(sum(match_count) FILTER (fresh), 0)::BIGINT AS matches_loaded,
       count(match_count) AS editions_stored, ifnull(sum(match_count), 0)::BIGINT AS matches_stored
FROM days LEFT JOIN held USING (run_date) GROUP BY ALL
"""

_DEDUPLICATED_MATCHES_SQL = f"""{STAGING_CTES}
    SELECT DISTINCT ON (competition_id, year, match_id) competition_id, year, match_id,
           [played::INTEGER, score1_ft, score2_ft, score1_et, score2_et, score1_p, score2_p]
               AS result,
           [round, stage, match_group, match_date::VARCHAR, team1, team2] AS details,
           score1_ft || '-' || score2_ft AS score
    FROM placed_matches ORDER BY place"""

MATCH_CHANGES = f"""
WITH {SNAPSHOT_CTES},
changed AS (FROM merged WHERE action <> 'kept'),
later AS (WITH documents AS (FROM changed), {_DEDUPLICATED_MATCHES_SQL}),
earlier AS (
    WITH documents AS (FROM raw_payloads SEMI JOIN changed USING (competition_id, year)),
    {_DEDUPLICATED_MATCHES_SQL}
)
SELECT competition_id, year, match_id,
       CASE WHEN earlier.result IS NULL THEN 'added' WHEN later.result IS NULL THEN 'removed'
            WHEN earlier.result IS DISTINCT FROM later.result THEN 'result'
            WHEN earlier.details IS DISTINCT FROM later.details THEN 'details' END AS change,
       earlier.score AS old_score, later.score AS new_score
FROM earlier FULL JOIN later USING (competition_id, year, match_id)
WHERE change IS NOT NULL
"""

EDITION_VERSIONS = f"""
WITH {SNAPSHOT_CTES},
placed AS (
    SELECT *, row_number() OVER in_order AS place,
           count(*) OVER (PARTITION BY competition_id, year) AS total
    FROM accepted
    WINDOW in_order AS (PARTITION BY competition_id, year ORDER BY fetched_at, snapshot_id)
    QUALIFY body IS DISTINCT FROM lag(body) OVER in_order
)
SELECT competition_id, year, row_number() OVER in_order AS version, snapshot_id,
       fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to,
       ifnull(lead(place) OVER in_order, total + 1) - place AS snapshots, match_count AS matches
FROM placed WINDOW in_order AS (PARTITION BY competition_id, year ORDER BY place)
"""

STANDINGS_AS_OF = f"""
WITH {SNAPSHOT_CTES},
documents AS (
    SELECT DISTINCT ON (competition_id, year) competition_id, year, snapshot_id, body AS payload
    FROM accepted WHERE fetched_at <= TIMESTAMP '2026-07-10 00:00:00'
    ORDER BY fetched_at DESC, snapshot_id DESC
),
{DOCUMENT_MART_CTES}
SELECT standings.*, snapshot_id FROM standings JOIN documents USING (competition_id, year)
"""

SOURCE_OUTAGES = f"""
WITH {SNAPSHOT_CTES},
failed AS (
    SELECT *, min({{'at': fetched_at, 'id': snapshot_id}}) FILTER (verdict = 'accepted') OVER (
               PARTITION BY competition_id, year ORDER BY fetched_at DESC, snapshot_id DESC
           ) AS recovery
    FROM downloads QUALIFY verdict <> 'accepted'
)
SELECT competition_id, year,
       row_number() OVER (PARTITION BY competition_id, year ORDER BY recovery) AS outage_no,
       min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at,
       recovery['at'] AS recovered_at, count(*) AS failures, count(*) - count(body) AS unreachable
FROM failed GROUP BY competition_id, year, recovery
"""
