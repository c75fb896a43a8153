"""DuckDB SQL for the batch job reports."""

from touchline.queries.history_sql import SNAPSHOT_CTES
from touchline.queries.marts_sql import DOCUMENT_MART_CTES, RAW_MART_CTES
from touchline.queries.serving_sql import SCORERS_FOR_YEAR, STANDINGS_FOR_YEAR
from touchline.schemas import MART_SCHEMAS

# Model name -> (CTE name, not-null columns, unique columns).
_CONSTRAINTS = {
    "raw_payloads": ("documents", "year payload", "year"),
    "stg_matches": ("matches", "match_key team1 team2 stage", "match_key"),
    "stg_goals": ("goals", "goal_key scorer", "goal_key"),
    "stg_tournaments": ("tournaments", "year", "year"),
    "standings": ("standings", "position team points", ""),
    "top_scorers": ("top_scorers", "player goals", ""),
    "scoring_trends": ("scoring_trends", "year goals_per_match", "year"),
    "knockout_upsets": ("knockout_upsets", "winner loser", ""),
    "team_records": ("team_records", "team", "team"),
}

_VIOLATIONS = {
    **{
        (model, column, "not_null"): f"{table} WHERE {column} IS NULL"
        for model, (table, not_null_columns, _) in _CONSTRAINTS.items()
        for column in not_null_columns.split()
    },
    **{
        (
            model,
            column,
            "unique",
        ): f"{table} GROUP BY 1, {column} HAVING count({column}) > 1"
        for model, (table, _, unique_columns) in _CONSTRAINTS.items()
        for column in unique_columns.split()
    },
    (
        "stg_matches",
        "stage",
        "accepted_values",
    ): "matches WHERE stage NOT IN ('group', 'knockout')",
    ("stg_goals", "match_key", "relationships"): (
        "goals ANTI JOIN matches USING (competition_id, match_key) WHERE match_key IS NOT NULL"
    ),
}

_ALL_VIOLATIONS = " UNION ALL ".join(
    f"SELECT competition_id, {', '.join(map(repr, check))} FROM {from_clause}"
    for check, from_clause in _VIOLATIONS.items()
)

# Derive `violations` from the models, and union the rows of all marts into `mart_rows`.
_QUALITY_CHECK_CTES = f"""
violations(competition_id, model, column_name, check_name) AS ({_ALL_VIOLATIONS}),
mart_names AS (
    SELECT unnest(['standings', 'top_scorers', 'scoring_trends', 'knockout_upsets', 'team_records'])
        AS mart
),
mart_rows(competition_id, mart, amount, match_date) AS (
    SELECT competition_id, 'knockout_upsets', points_gap, match_date FROM knockout_upsets
    UNION ALL SELECT competition_id, 'standings', points, NULL FROM standings
    UNION ALL SELECT competition_id, 'top_scorers', goals, NULL FROM top_scorers
    UNION ALL SELECT competition_id, 'scoring_trends', total_goals, NULL FROM scoring_trends
    UNION ALL SELECT competition_id, 'team_records', won, NULL FROM team_records
)"""

_MERGED_MART_CTES = f"{SNAPSHOT_CTES}, documents AS (FROM merged), {DOCUMENT_MART_CTES}"

VALIDATE_SNAPSHOTS = f"""
WITH {SNAPSHOT_CTES}
SELECT snapshot_id, competition_id, year, verdict, match_count AS matches FROM downloads
"""

REPLACE_EDITIONS = f"""
WITH {SNAPSHOT_CTES}
SELECT * EXCLUDE (payload, listed), strlen(payload) AS payload_bytes,
       if(json_type(listed) = 'ARRAY', json_array_length(listed), NULL)::BIGINT AS matches
FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON -> '$.matches' AS listed FROM merged)
"""

QUALITY_REPORT = f"""
WITH {RAW_MART_CTES}, {_QUALITY_CHECK_CTES}
SELECT model, column_name, check_name, count(competition_id) AS failures,
       count(DISTINCT competition_id) AS competitions
FROM (VALUES {", ".join(map(repr, _VIOLATIONS))}) declared(model, column_name, check_name)
LEFT JOIN violations USING (model, column_name, check_name) GROUP BY ALL
"""

PUBLISHABLE_COMPETITIONS = f"""
WITH {RAW_MART_CTES}, {_QUALITY_CHECK_CTES}
SELECT competition_id, count(label) = 0 AS passed, count(label) AS failures,
       ifnull(string_agg(DISTINCT label, ', ' ORDER BY label), '') AS failed_checks
FROM (SELECT DISTINCT competition_id FROM raw_payloads) LEFT JOIN (
    SELECT competition_id, model || '.' || column_name || ' ' || check_name AS label FROM violations
) USING (competition_id)
GROUP BY competition_id
"""

BUILD_MARTS = f"""
WITH {RAW_MART_CTES}, {_QUALITY_CHECK_CTES}
SELECT *, if(passed, rows_built, 0) AS rows_written
FROM (
    SELECT competition_id, mart, count(mart_rows.mart) AS rows_built,
           ifnull(sum(amount), 0)::BIGINT AS total,
           competition_id NOT IN (SELECT competition_id FROM violations) AS passed
    FROM (SELECT DISTINCT competition_id, mart FROM raw_payloads, mart_names)
    LEFT JOIN mart_rows USING (competition_id, mart) GROUP BY competition_id, mart
)
"""

PUBLISH_MARTS = f"""
WITH {RAW_MART_CTES}, {_QUALITY_CHECK_CTES}
SELECT mart, count(competition_id) AS rows_published,
       count(DISTINCT competition_id) AS competitions, ifnull(sum(amount), 0)::BIGINT AS total,
       max(match_date)::VARCHAR AS last_date
FROM mart_names LEFT JOIN (FROM mart_rows ANTI JOIN violations USING (competition_id)) USING (mart)
GROUP BY mart
"""

FULL_REFRESH = f"""
WITH {SNAPSHOT_CTES},
attempts AS (
    SELECT competition_id, year, body, match_count,
           min(year) FILTER (match_count IS NULL) OVER (PARTITION BY competition_id) AS failed_year,
           failed_year IS NULL OR year < failed_year AS loaded
    FROM (SELECT DISTINCT * FROM expected_editions) LEFT JOIN (
        SELECT DISTINCT ON (competition_id, year) * FROM downloads
        ORDER BY fetched_at DESC, snapshot_id DESC
    ) USING (competition_id, year)
),
documents AS (
    SELECT competition_id, year, ifnull(body, payload) AS payload
    FROM raw_payloads FULL JOIN (FROM attempts WHERE loaded) USING (competition_id, year)
),
{DOCUMENT_MART_CTES}, {_QUALITY_CHECK_CTES}
SELECT competition_id,
       if(failed_year IS NULL, if(faults > 0, 'tests failed', 'published'), 'extract failed')
           AS status,
       failed_year, editions_loaded, matches_loaded,
       if(failed_year IS NULL, ifnull(faults, 0), NULL) AS failures,
       if(status = 'published', ifnull(built, 0), 0) AS rows_published
FROM (
    SELECT competition_id, failed_year, count(*) FILTER (loaded) AS editions_loaded,
           sum(if(loaded, match_count, 0))::BIGINT AS matches_loaded
    FROM attempts GROUP BY ALL
)
LEFT JOIN (SELECT competition_id, count(*) AS faults FROM violations GROUP BY 1)
    USING (competition_id)
LEFT JOIN (SELECT competition_id, count(*) AS built FROM mart_rows GROUP BY 1)
    USING (competition_id)
"""

REFRESH_RUN_LOG = f"""
SELECT run_no, competition_id, stage,
       CASE WHEN stage = 'load' THEN if(status = 'extract failed', 'failed', 'done')
            WHEN stage = 'transform' AND status = 'tests failed' THEN 'failed'
            WHEN status != 'published' THEN 'not run'
            WHEN stage = 'publish' AND run_no = 1 THEN 'skipped' ELSE 'done' END AS outcome,
       if(stage = 'load', matches_loaded, if(outcome = 'done', rows_published, NULL)) AS row_count,
       if(stage = 'load', failed_year, NULL) AS failed_year,
       if(stage = 'transform', failures, NULL) AS failures
FROM ({FULL_REFRESH}), (VALUES (1), (2)) runs(run_no),
     (VALUES ('load'), ('transform'), ('publish')) stages(stage)
"""

_TEXT_FORMAT_BY_TYPE = {"double": "printf('%.3f', {})"}
_COLUMN_STATISTICS = " UNION ALL ".join(
    f"""SELECT '{mart}' AS mart, '{column}' AS column_name, '{dtype}' AS data_type,
        count(*) AS row_count, count(*) - count({column}) AS null_count,
        count(DISTINCT {column}) AS distinct_values,
        {_TEXT_FORMAT_BY_TYPE.get(dtype, "{}::VARCHAR").format(f"min({column})")} AS min_value,
        {_TEXT_FORMAT_BY_TYPE.get(dtype, "{}::VARCHAR").format(f"max({column})")} AS max_value
    FROM {mart} ANTI JOIN violations USING (competition_id)"""
    for mart, schema in MART_SCHEMAS.items()
    for column, dtype in map(str.split, schema.split(","))
)

MART_CATALOG = f"WITH {RAW_MART_CTES}, {_QUALITY_CHECK_CTES} {_COLUMN_STATISTICS}"

_ROWS_AS_JSON_SQL = " UNION ALL ".join(
    f"""SELECT competition_id, '{mart}' AS mart, to_json(whole)::VARCHAR AS content
    FROM {mart} AS whole ANTI JOIN violations USING (competition_id)"""
    for mart in MART_SCHEMAS
)

RECONCILE_TARGETS = f"""
SELECT competition_id, mart, sum(here)::BIGINT AS rows_local, sum(there)::BIGINT AS rows_target,
       sum(greatest(here - there, 0))::BIGINT AS only_local,
       sum(greatest(there - here, 0))::BIGINT AS only_target,
       CASE WHEN rows_target = 0 THEN 'missing' WHEN rows_local = 0 THEN 'orphaned'
            WHEN bool_and(here = there) THEN 'in sync' ELSE 'stale' END AS status
FROM (
    SELECT competition_id, mart, count(*) FILTER (fresh) AS here, count(*) - here AS there
    FROM (
        (WITH {RAW_MART_CTES}, {_QUALITY_CHECK_CTES} SELECT *, false AS fresh FROM ({_ROWS_AS_JSON_SQL}))
        UNION ALL
        (WITH {_MERGED_MART_CTES}, {_QUALITY_CHECK_CTES} SELECT *, true FROM ({_ROWS_AS_JSON_SQL}))
    )
    GROUP BY competition_id, mart, content
)
GROUP BY competition_id, mart
"""

ROLL_BACK_EDITIONS = f"""
WITH {SNAPSHOT_CTES},
versions AS MATERIALIZED (
    SELECT *, row_number() OVER () AS version_id,
           row_number() OVER (
               PARTITION BY competition_id, year
               ORDER BY fetched_at DESC, snapshot_id DESC NULLS FIRST
           ) - 1 AS passed_over
    FROM (
        SELECT competition_id, year, fetched_at, body AS payload, snapshot_id FROM accepted
        UNION ALL BY NAME FROM raw_payloads
    )
),
documents AS (SELECT version_id AS competition_id, year, payload FROM versions),
{DOCUMENT_MART_CTES}, {_QUALITY_CHECK_CTES},
judged AS (
    SELECT *, ifnull(n, 0) AS faults,
           faults = 0 AND ifnull(
               json_array_length(if(json_valid(payload), payload, NULL), '$.matches') > 0, false
           ) AS sound
    FROM versions LEFT JOIN (
        SELECT competition_id AS version_id, count(*) AS n FROM violations GROUP BY 1
    ) USING (version_id)
)
SELECT DISTINCT ON (competition_id, year) competition_id, year,
       if(sound, if(passed_over = 0, 'kept', 'rolled back'), 'unrepairable') AS action,
       arg_min(faults, passed_over) OVER (PARTITION BY competition_id, year) AS failures,
       snapshot_id, fetched_at, strlen(payload) AS payload_bytes, passed_over
FROM judged ORDER BY sound DESC, passed_over
"""

PRUNE_DOWNLOAD_LOG = f"""
WITH {SNAPSHOT_CTES},
staying AS (
    SELECT *, fetched_at >= TIMESTAMP '2026-07-01' AS recent FROM downloads
    WINDOW newest AS (
        PARTITION BY competition_id, year, recent ORDER BY fetched_at DESC, snapshot_id DESC
    )
    QUALIFY recent OR row_number() OVER newest = 1
        OR (verdict = 'accepted' AND count(match_count) OVER newest = 1)
)
FROM (
    SELECT competition_id, year, count(*) AS rows_before,
           ifnull(sum(strlen(body)), 0)::BIGINT AS bytes_before
    FROM source_snapshots GROUP BY ALL
)
JOIN (
    SELECT competition_id, year, count(*) AS rows_after,
           ifnull(sum(strlen(body)), 0)::BIGINT AS bytes_after, min(fetched_at) AS oldest_kept
    FROM staying GROUP BY ALL
) USING (competition_id, year)
"""

INCREMENTAL_UPSETS = f"""
SELECT competition_id, year, winner, loser, points_gap,
       count(*) FILTER (NOT updated) AS rows_before, count(*) FILTER (updated) AS rows_after
FROM (
    (WITH {RAW_MART_CTES} SELECT *, false AS updated FROM knockout_upsets)
    UNION ALL
    (WITH {_MERGED_MART_CTES} SELECT *, true FROM knockout_upsets)
)
GROUP BY ALL
"""

INCREMENTAL_TEAM_RECORDS = f"""
SELECT later.*, ifnull(earlier.played, 0) AS played_before
FROM (WITH {_MERGED_MART_CTES} FROM team_records) later
LEFT JOIN (WITH {RAW_MART_CTES} FROM team_records) earlier
    ON later.competition_id = earlier.competition_id
    AND later.team IS NOT DISTINCT FROM earlier.team
"""

_EXPORTS = {
    "standings": (
        f"SELECT *, row_no AS record_no FROM ({STANDINGS_FOR_YEAR})",
        "group,position,team,played,won,drawn,lost,goals_for,goals_against,goal_difference,points",
    ),
    "scorers": (
        f"SELECT *, rank AS record_no FROM ({SCORERS_FOR_YEAR})",
        "rank,player,team,goals",
    ),
}


def _build_records_sql(name: str) -> str:
    query, header = _EXPORTS[name]
    string_casts = ", ".join(f'"{field}"::VARCHAR' for field in header.split(","))
    return f"""
    SELECT competition_id, '{name}_2026' AS stem, record_no, '{header}' AS header,
           [{string_casts}] AS texts
    FROM ({query})"""


_RECORDS_CTE = f"records AS ({' UNION ALL '.join(map(_build_records_sql, _EXPORTS))})"

EXPORT_JSON = f"""
WITH {_RECORDS_CTE}
SELECT competition_id, stem || '.json' AS file_name, record_no,
       unnest(string_split(header, ',')) AS field, unnest(texts) AS value
FROM records
"""

EXPORT_CSV = f"""
WITH {_RECORDS_CTE}
SELECT DISTINCT competition_id, stem || '.csv' AS file_name, 0::BIGINT AS line_no, header AS line
FROM records
UNION ALL
SELECT competition_id, stem || '.csv', record_no, array_to_string(
    ['"' || replace(ifnull(cell, 'null'), '"', '""') || '"' FOR cell IN texts], ',')
FROM records
"""
