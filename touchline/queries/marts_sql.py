"""DuckDB SQL for the five marts."""

from touchline.queries.staging_sql import FEED_CTES, RESULT_CTES, STAGING_CTES

# Aggregate expressions for a team's record, computed over `appearances`.
RECORD_AGGREGATES = """
    count(DISTINCT (competition_id, year)) AS tournaments,
    min(year) AS first_year, max(year) AS last_year, count(*) AS played,
    sum(is_win)::BIGINT AS won, sum(is_draw)::BIGINT AS drawn, sum(is_loss)::BIGINT AS lost,
    sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
    round(sum(is_win)::DOUBLE / count(*) * 1000) / 1000 AS win_rate"""

# Build one CTE per mart from `sides`, `outcomes` and `goals`.
MART_CTES = f"""
group_totals AS (
    SELECT competition_id, year, match_group, team, count(*) AS played,
           count_if(result = 'win')::BIGINT AS won, count_if(result = 'draw')::BIGINT AS drawn,
           count_if(result = 'loss')::BIGINT AS lost, sum(sides.goals_for)::BIGINT AS goals_for,
           sum(sides.goals_against)::BIGINT AS goals_against,
           (sum(sides.goals_for) - sum(sides.goals_against))::BIGINT AS goal_difference,
           sum(sides.points)::BIGINT AS points
    FROM sides WHERE stage = 'group' GROUP BY ALL
),
standings AS (
    SELECT *, row_number() OVER in_group AS position FROM group_totals
    WINDOW in_group AS (
        PARTITION BY competition_id, year, match_group
        ORDER BY points DESC, goal_difference DESC, goals_for DESC, team
    )
),
tallies AS (
    SELECT competition_id, year, scorer AS player, team, count(*) AS goals
    FROM goals WHERE is_owngoal IS NOT TRUE GROUP BY ALL
),
top_scorers AS (
    SELECT *, row_number() OVER in_edition AS scorer_rank FROM tallies
    WINDOW in_edition AS (PARTITION BY competition_id, year ORDER BY goals DESC, player, team)
),
scoring_trends AS (
    SELECT competition_id, year, count(*) AS matches, sum(both_goals)::BIGINT AS total_goals,
           round(total_goals / count(both_goals) * 100) / 100 AS goals_per_match,
           count(*) - count(winner) AS draws, round(draws / count(*) * 1000) / 1000 AS draw_rate,
           count_if(decided_by = 'extra time')::BIGINT AS decided_in_extra_time,
           count(score1_p) AS decided_on_penalties
    FROM outcomes GROUP BY competition_id, year
),
knockout_pairings AS (
    SELECT competition_id, year, round, match_date, winner, loser,
           format(if(winner = team1, '{{0}}-{{1}}', '{{1}}-{{0}}'), goals1, goals2) AS score,
           decided_by, victor.points AS winner_group_points, beaten.points AS loser_group_points,
           victor.goal_difference AS winner_group_gd, beaten.goal_difference AS loser_group_gd,
           loser_group_points - winner_group_points AS points_gap
    FROM outcomes
    JOIN (SELECT *, team AS winner FROM group_totals) victor USING (competition_id, year, winner)
    JOIN (SELECT *, team AS loser FROM group_totals) beaten USING (competition_id, year, loser)
    WHERE stage = 'knockout'
),
knockout_upsets AS (
    FROM knockout_pairings
    WHERE if(points_gap = 0, loser_group_gd - winner_group_gd, points_gap) > 0
),
appearances AS (
    SELECT *, ((winner = team) IS TRUE)::INTEGER AS is_win, (winner IS NULL)::INTEGER AS is_draw,
           ((winner <> team) IS TRUE)::INTEGER AS is_loss
    FROM (
        SELECT competition_id, year, winner, unnest([team1, team2]) AS team,
               unnest([goals1, goals2]) AS scored, unnest([goals2, goals1]) AS conceded
        FROM outcomes
    )
),
team_records AS (SELECT competition_id, team, {RECORD_AGGREGATES} FROM appearances GROUP BY ALL)"""

FEED_MART_CTES = f"{FEED_CTES}, {MART_CTES}"
DOCUMENT_MART_CTES = f"{STAGING_CTES}, {RESULT_CTES}, {MART_CTES}"
RAW_MART_CTES = f"documents AS (FROM raw_payloads), {DOCUMENT_MART_CTES}"

STANDINGS = f"WITH {FEED_MART_CTES} SELECT * FROM standings"

TOP_SCORERS = f"WITH {FEED_MART_CTES} SELECT * FROM top_scorers"

SCORING_TRENDS = f"WITH {FEED_MART_CTES} SELECT * FROM scoring_trends"

KNOCKOUT_UPSETS = f"WITH {FEED_MART_CTES} SELECT * FROM knockout_upsets"

TEAM_RECORDS = f"WITH {FEED_MART_CTES} SELECT * FROM team_records"
