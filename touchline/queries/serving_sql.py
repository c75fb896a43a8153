"""DuckDB SQL for the serving-layer reports, with their default parameters."""

from touchline.queries.marts_sql import FEED_MART_CTES, RECORD_AGGREGATES, RAW_MART_CTES
from touchline.queries.staging_sql import RAW_STAGING_CTES

LIST_TOURNAMENTS = f"""
WITH {RAW_STAGING_CTES}
SELECT row_number() OVER (ORDER BY year, competition_id) AS row_no, * FROM tournaments
"""

STANDINGS_FOR_YEAR = f"""
WITH {FEED_MART_CTES}
SELECT competition_id,
       row_number() OVER (PARTITION BY competition_id ORDER BY match_group, position) AS row_no,
       match_group AS "group", position, * EXCLUDE (competition_id, year, match_group, position)
FROM standings WHERE year = 2026
"""

SCORERS_FOR_YEAR = f"""
WITH {FEED_MART_CTES}
SELECT competition_id, scorer_rank AS rank, * EXCLUDE (competition_id, year, scorer_rank)
FROM top_scorers WHERE year = 2026 AND rank <= 10
"""

TRENDS_BY_YEAR = f"""
WITH {FEED_MART_CTES}
SELECT competition_id, year, rank() OVER (PARTITION BY competition_id ORDER BY year) AS row_no,
       matches, total_goals, goals_per_match, draw_rate,
       goals_per_match / nullif(max(goals_per_match) OVER (PARTITION BY competition_id), 0)
           AS share_of_peak
FROM scoring_trends
"""

TOP_UPSETS = f"""
WITH {FEED_MART_CTES}
SELECT row_number() OVER (
           ORDER BY -points_gap, year, competition_id, round, match_date, winner, loser, score,
                    decided_by, winner_group_points
       ) AS rank,
       * EXCLUDE (winner_group_gd, loser_group_gd),
       score || CASE decided_by WHEN 'penalties' THEN ' (p)' WHEN 'extra time' THEN ' (aet)'
                ELSE '' END AS score_label,
       '+' || points_gap AS gap_label
FROM knockout_upsets QUALIFY rank <= 25
"""

TOP_TEAMS = f"""
WITH {FEED_MART_CTES}
SELECT row_number() OVER (ORDER BY -won, -played, team) AS rank, *,
       round(win_rate * 100)::BIGINT || '%' AS win_percent
FROM (SELECT team, {RECORD_AGGREGATES} FROM appearances GROUP BY team) QUALIFY rank <= 50
"""

YEAR_SUMMARY = f"""
WITH {FEED_MART_CTES}
SELECT competition_id, matches, total_goals,
       printf('%.2f', goals_per_match) AS goals_per_match_text,
       round(draw_rate * 100)::BIGINT || '%' AS draw_percent, draws
FROM scoring_trends WHERE year = 2026
"""

QUALIFICATION_TABLES = f"""
WITH {FEED_MART_CTES}
SELECT competition_id, year, match_group, team, position, points,
       if(goal_difference = 0, '0', printf('%+d', goal_difference)) AS goal_difference_label,
       year = 2026 AND position IN (1, 2) AS qualified, (year, position) = (2026, 2) AS cutline
FROM standings
"""

EDITION_PAGES = f"""
WITH {RAW_MART_CTES}
SELECT competition_id, year, name, ifnull(trend.matches, 0) AS matches, total_goals,
       goals_per_match, ifnull(winners, []) AS group_winners,
       ifnull(players, []) AS leading_scorers, ifnull(surprises, 0) AS upsets
FROM tournaments
LEFT JOIN scoring_trends trend USING (competition_id, year)
LEFT JOIN (
    SELECT competition_id, year, list(team ORDER BY match_group) AS winners
    FROM standings WHERE position = 1 AND team IS NOT NULL GROUP BY ALL
) USING (competition_id, year)
LEFT JOIN (
    SELECT competition_id, year, list(player ORDER BY scorer_rank) AS players
    FROM top_scorers WHERE scorer_rank <= 10 AND player IS NOT NULL GROUP BY ALL
) USING (competition_id, year)
LEFT JOIN (
    SELECT competition_id, year, count(*) AS surprises FROM knockout_upsets GROUP BY ALL
) USING (competition_id, year)
"""
