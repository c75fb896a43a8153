"""DuckDB reference SQL for the analytics queries, favouring simplicity over scalability."""

from touchline.queries.marts_sql import FEED_MART_CTES, MART_CTES
from touchline.queries.staging_sql import (
    CURRENT_CTES,
    FEED_CTES,
    RESULT_CTES,
    VALID_RESULT_CTES,
    parse_minute_sql,
    parse_stoppage_sql,
)

_CURRENT_RESULT_CTES = (
    f"{CURRENT_CTES}, matches AS (FROM current_matches), {RESULT_CTES}"
)

TEAM_FORM = f"""
WITH {VALID_RESULT_CTES}
SELECT competition_id, year, match_id, team, match_date,
       ifnull(string_agg(upper(result[1]), '') OVER recent, '') AS form,
       ifnull(sum(points) OVER recent, 0)::BIGINT AS form_points,
       ifnull(sum(margin) OVER recent, 0)::BIGINT AS form_goal_difference,
       (match_date - max(match_date) OVER recent)::INTEGER AS rest_days
FROM sides WHERE match_date IS NOT NULL
WINDOW recent AS (
    PARTITION BY team ORDER BY match_date, record_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
"""

TEAM_STREAKS = f"""
WITH {VALID_RESULT_CTES},
numbered AS (
    SELECT team, match_date, result,
           row_number() OVER (PARTITION BY team ORDER BY match_date DESC, record_id DESC) AS ago
    FROM sides WHERE match_date IS NOT NULL
),
members AS (
    SELECT *, ago - row_number() OVER (PARTITION BY team, kind ORDER BY ago) AS island
    FROM numbered JOIN (
        VALUES ('winning', 'win'), ('unbeaten', 'win'), ('unbeaten', 'draw'), ('losing', 'loss')
    ) kinds(kind, result) USING (result)
)
SELECT team, kind, count(*) AS matches, min(match_date) AS first_date,
       max(match_date) AS last_date, min(ago) = 1 AS ongoing
FROM members GROUP BY team, kind, island
QUALIFY row_number() OVER (PARTITION BY team, kind ORDER BY count(*) DESC, island DESC) = 1
"""

HEAD_TO_HEAD = f"""
WITH {VALID_RESULT_CTES}
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (winner = team_a) AS wins_a,
       count(*) FILTER (lead = 0) AS draws, count(*) FILTER (winner = team_b) AS wins_b,
       count(*) FILTER (by_shootout) AS shootouts,
       sum(if(team1 < team2, goals1, goals2))::BIGINT AS goals_a,
       sum(if(team1 < team2, goals2, goals1))::BIGINT AS goals_b,
       min(year) AS first_year, max(year) AS last_year
FROM (SELECT *, least(team1, team2) AS team_a, greatest(team1, team2) AS team_b FROM outcomes)
GROUP BY ALL
"""

TEAM_TITLES = f"""
WITH {VALID_RESULT_CTES},
deciders AS (
    SELECT DISTINCT ON (competition_id, year) competition_id, year, winner, loser FROM outcomes
    WHERE stage = 'knockout' AND round = 'Final' AND lead <> 0 ORDER BY match_id DESC
),
finalists AS (
    SELECT winner AS team, year AS title,
           winner = lag(winner) OVER (PARTITION BY competition_id ORDER BY year) AS defended
    FROM deciders
    UNION ALL SELECT loser, NULL, false FROM deciders
)
SELECT team, count(*) AS finals, count(title) AS titles, min(title) AS first_title,
       max(title) AS last_title, count(*) FILTER (defended) AS defences
FROM finalists GROUP BY team
"""

_GROUP_SIDES_CTE = """
group_sides AS (
    SELECT *, dense_rank() OVER (ORDER BY competition_id, year, match_group) AS group_id
    FROM sides WHERE stage = 'group'
)"""

STANDINGS_HEAD_TO_HEAD = f"""
WITH {VALID_RESULT_CTES}, {_GROUP_SIDES_CTE},
totals AS (
    SELECT group_id, competition_id, year, match_group, team,
           [sum(points), sum(margin), sum(goals_for)]::BIGINT[] AS figures
    FROM group_sides GROUP BY ALL
),
among_level AS (
    SELECT own.group_id, own.team, [sum(points), sum(margin), sum(goals_for)] AS mutual
    FROM totals own
    JOIN totals other ON own.group_id = other.group_id AND own.figures = other.figures
    JOIN group_sides met
        ON met.group_id = own.group_id AND met.team = own.team AND met.opponent = other.team
    GROUP BY ALL
)
SELECT competition_id, year, match_group, team, figures[1] AS points,
       figures[2] AS goal_difference, figures[3] AS goals_for,
       count(*) OVER (PARTITION BY group_id, figures) AS tied_teams,
       row_number() OVER (
           PARTITION BY group_id ORDER BY figures DESC, ifnull(mutual, [0, 0, 0]) DESC, team
       ) AS position
FROM totals LEFT JOIN among_level USING (group_id, team)
"""

STANDINGS_BY_DATE = f"""
WITH {VALID_RESULT_CTES}, {_GROUP_SIDES_CTE},
dated AS (FROM group_sides WHERE match_date IS NOT NULL),
day_tables AS (
    SELECT competition_id, year, match_group, day, team,
           count(*) FILTER (match_date <= day) AS played,
           sum(if(match_date <= day, points, 0))::BIGINT AS points,
           sum(if(match_date <= day, margin, 0))::BIGINT AS goal_difference,
           sum(if(match_date <= day, goals_for, 0))::BIGINT AS goals_for
    FROM dated JOIN (SELECT DISTINCT group_id, match_date AS day FROM dated) USING (group_id)
    GROUP BY ALL
)
SELECT * RENAME (day AS match_date), row_number() OVER (
    PARTITION BY competition_id, year, match_group, day
    ORDER BY [points, goal_difference, goals_for] DESC, team
) AS position
FROM day_tables
"""

POINTS_RULE_COMPARISON = f"""
WITH {FEED_MART_CTES}
SELECT competition_id, year, match_group, team, 2 * won + drawn AS points_two,
       3 * won + drawn AS points_three,
       row_number() OVER (in_group ORDER BY -points_two, -goal_difference, -goals_for, team)
           AS position_two,
       row_number() OVER (in_group ORDER BY -points_three, -goal_difference, -goals_for, team)
           AS position_three,
       position_two <> position_three AS moved
FROM group_totals WINDOW in_group AS (PARTITION BY competition_id, year, match_group)
"""

QUALIFICATION_OUTLOOK = f"""
WITH {_CURRENT_RESULT_CTES},
entries AS (
    SELECT competition_id, match_group, team, sum(earned)::BIGINT AS points,
           count(*) FILTER (NOT played) AS remaining,
           sum(if(played, earned, 3))::BIGINT AS max_points
    FROM (
        SELECT * RENAME (points AS earned) FROM sides
        UNION ALL BY NAME
        SELECT *, unnest([team1, team2]) AS team, 0 AS earned FROM matches WHERE NOT played
    )
    WHERE year = 2026 AND stage = 'group' AND match_group IS NOT NULL AND team1 <> team2
    GROUP BY ALL
)
SELECT own.*, CASE
    WHEN count(*) FILTER (other.team <> own.team AND other.max_points >= own.points) < 2
        THEN 'through'
    WHEN count(*) FILTER (other.points > own.max_points) >= 2 THEN 'out'
    ELSE 'open' END AS outlook
FROM entries own JOIN entries other USING (competition_id, match_group)
GROUP BY ALL HAVING sum(other.remaining) > 0
"""

UPSET_RATES = f"""
WITH {VALID_RESULT_CTES},
records AS (
    SELECT competition_id, year, team, [sum(points), sum(margin)]::BIGINT[] AS figures
    FROM sides WHERE stage = 'group' GROUP BY ALL
)
SELECT if(year < 1994, 'two points', 'three points') AS era,
       abs(victor[1] - beaten[1]) AS points_gap, count(*) AS matches,
       count(*) FILTER (victor < beaten) AS upsets, avg((victor < beaten)::INTEGER) AS upset_rate
FROM outcomes
JOIN records won(competition_id, year, winner, victor) USING (competition_id, year, winner)
JOIN records lost(competition_id, year, loser, beaten) USING (competition_id, year, loser)
WHERE stage = 'knockout' AND victor <> beaten GROUP BY ALL
"""

RESOLVE_FIXTURES = f"""
WITH {_CURRENT_RESULT_CTES},
slots AS (
    SELECT *, try_cast(placeholder[2:] AS BIGINT) AS source_id
    FROM (
        SELECT competition_id, year, match_id, unnest([1, 2]) AS side,
               unnest([team1, team2]) AS placeholder
        FROM matches WHERE NOT played
    )
    WHERE regexp_full_match(placeholder, '[WL][0-9]{{1,18}}')
),
sources(competition_id, year, source_id, state, winner, loser) AS (
    SELECT competition_id, year, match_id, if(lead <> 0, 'resolved', 'undecided'), winner, loser
    FROM outcomes
    UNION ALL
    SELECT competition_id, year, match_id, 'waiting', NULL, NULL FROM matches WHERE NOT played
)
SELECT slots.* EXCLUDE (source_id), ifnull(state, 'unknown match') AS status,
       if(placeholder[1] = 'W', winner, loser) AS team
FROM slots LEFT JOIN sources USING (competition_id, year, source_id)
"""

RESOLVE_GROUP_PLACES = f"""
WITH {_CURRENT_RESULT_CTES}, goals AS (FROM current_goals), {MART_CTES},
slots AS (
    SELECT *, 'Group ' || placeholder[2:] AS match_group,
           try_cast(placeholder[1] AS BIGINT) AS position
    FROM (
        SELECT competition_id, year, match_id, unnest([1, 2]) AS side,
               unnest([team1, team2]) AS placeholder
        FROM matches WHERE NOT played
    )
    WHERE regexp_full_match(placeholder, '[12][0-9A-Z]+')
)
SELECT slots.* EXCLUDE (match_group, position),
       CASE WHEN unplayed > 0 THEN 'waiting' WHEN unplayed IS NULL THEN 'unknown group'
            WHEN standings.team IS NULL THEN 'undecided' ELSE 'resolved' END AS status,
       if(unplayed = 0, standings.team, NULL) AS team
FROM slots
LEFT JOIN (
    SELECT competition_id, year, match_group, count(*) FILTER (NOT played) AS unplayed
    FROM matches WHERE stage = 'group' GROUP BY ALL
) USING (competition_id, year, match_group)
LEFT JOIN standings USING (competition_id, year, match_group, position)
"""

ELIMINATION_CHAINS = f"""
WITH RECURSIVE {VALID_RESULT_CTES},
wins AS (
    SELECT competition_id, year, match_id, winner, loser FROM outcomes
    WHERE stage = 'knockout' AND lead <> 0
),
linked AS MATERIALIZED (
    SELECT *, (
        SELECT min(later.match_id) FROM wins later
        WHERE later.competition_id = wins.competition_id AND later.year = wins.year
            AND later.loser = wins.winner AND later.match_id > wins.match_id
    ) AS successor
    FROM wins
),
walks AS (
    SELECT *, 0::BIGINT AS links, match_id AS last_match_id, winner AS last_winner FROM linked
    UNION ALL
    SELECT walks.competition_id, walks.year, walks.match_id, walks.winner, walks.loser,
           linked.successor, links + 1, linked.match_id, linked.winner
    FROM walks JOIN linked ON linked.competition_id = walks.competition_id
        AND linked.year = walks.year AND linked.match_id = walks.successor
)
SELECT * EXCLUDE (successor) FROM walks WHERE successor IS NULL
"""

ERA_SCORING = f"""
WITH {FEED_CTES}
SELECT (floor(year / 10) * 10)::INTEGER AS decade,
       if(stage IN ('group', 'knockout'), stage, 'other') AS stage_class, count(*) AS matches,
       sum(both_goals)::BIGINT AS total_goals, avg(both_goals) AS goals_per_match,
       count(*) FILTER (winner IS NULL) / count(*) AS draw_rate,
       count(score1_p) / count(*) AS shootout_rate
FROM outcomes GROUP BY CUBE (1, 2) HAVING count(*) > 0
"""

SCORING_OUTLIERS = f"""
WITH {FEED_CTES},
means AS (
    SELECT competition_id, year, sum(both_goals)::BIGINT / count(*) AS goals_per_match
    FROM outcomes WHERE both_goals IS NOT NULL GROUP BY ALL
)
SELECT means.*, ranked[(n + 3) // 4] AS lower_quartile, ranked[(n + 1) // 2] AS year_median,
       ranked[(3 * n + 3) // 4] AS upper_quartile,
       CASE WHEN goals_per_match - (2.5 * upper_quartile - 1.5 * lower_quartile) > 1e-9 THEN 'high'
            WHEN (2.5 * lower_quartile - 1.5 * upper_quartile) - goals_per_match > 1e-9 THEN 'low'
            ELSE 'no' END AS outlier
FROM means JOIN (
    SELECT year, list_sort(list(goals_per_match)) AS ranked, count(*) AS n FROM means GROUP BY year
) USING (year)
"""

SCORING_TREND_LINES = f"""
WITH {FEED_CTES}
SELECT * EXCLUDE (slope, intercept), intercept + slope * first_year AS fitted_first,
       intercept + slope * last_year AS fitted_last,
       intercept + slope * (last_year + 4) AS projected
FROM (
    SELECT competition_id, count(DISTINCT year) AS editions, count(*) AS matches,
           min(year) AS first_year, max(year) AS last_year, regr_slope(both_goals, year) AS slope,
           regr_intercept(both_goals, year) AS intercept
    FROM outcomes WHERE both_goals IS NOT NULL GROUP BY competition_id HAVING editions >= 3
)
"""

GOAL_TIMING = f"""
SELECT year, ifnull(
           ['1-15', '16-30', '31-45', '46-60', '61-75', '76-90', '91-105', '106-120']
               [ceil({parse_minute_sql("minute_raw")} / 15)::BIGINT],
           'unknown') AS period,
       count(*) AS goals, count({parse_stoppage_sql("minute_raw")}) AS stoppage_goals,
       count(*) FILTER (is_penalty) AS penalties, count(*) FILTER (is_owngoal) AS own_goals,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM goal_rows GROUP BY 1, 2
"""

_PROGRESSION_CTE = f"""
progression AS (
    SELECT competition_id, year, match_id, row_number() OVER so_far AS goal_no, side, scorer,
           {parse_minute_sql("minute_raw")} AS minute,
           count(*) FILTER (side = 1) OVER so_far AS score1,
           count(*) FILTER (side = 2) OVER so_far AS score2
    FROM current_goals WHERE side IN (1, 2)
    WINDOW so_far AS (
        PARTITION BY competition_id, year, match_id
        ORDER BY {parse_minute_sql("minute_raw")}, ifnull({parse_stoppage_sql("minute_raw")}, 0), side,
                 goal_index
    )
)"""

SCORE_PROGRESSION = f"""
WITH {CURRENT_CTES}, {_PROGRESSION_CTE}
SELECT *, ['trails', 'levels', 'leads', 'extends']
    [2 + greatest(-1, least(2, (score1 - score2) * (3 - 2 * side)))] AS effect
FROM progression
"""

COMEBACK_WINS = f"""
WITH {_CURRENT_RESULT_CTES}, {_PROGRESSION_CTE}
SELECT competition_id, year, match_id, winner, loser, max((score2 - score1) * lead) AS deficit,
       format(if(lead = 1, '{{0}}-{{1}}', '{{1}}-{{0}}'), goals1, goals2) AS score, by_shootout
FROM outcomes JOIN progression USING (competition_id, year, match_id)
GROUP BY competition_id, year, match_id, winner, loser, lead, goals1, goals2, by_shootout
HAVING deficit > 0 AND count(minute) = count(*) AND max(score1) = goals1 AND max(score2) = goals2
"""

CAREER_SCORERS = f"""
WITH {CURRENT_CTES}
SELECT scorer AS player, team, count(*) AS goals, count(*) FILTER (is_penalty) AS penalties,
       count(DISTINCT (competition_id, year)) AS editions, min(year) AS first_year,
       max(year) AS last_year, count(*) FILTER (nth = 3) AS hat_tricks,
       rank() OVER (ORDER BY count(*) DESC) AS career_rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY scorer, team, competition_id, year, match_id) AS nth
    FROM current_goals WHERE is_owngoal IS NOT TRUE AND scorer IS NOT NULL AND team IS NOT NULL
)
GROUP BY scorer, team
"""
