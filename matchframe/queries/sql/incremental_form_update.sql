-- How the form table changed with the rows fetched from February 2025 on.
-- uses: rolling_form
WITH old_rows AS (
    SELECT DISTINCT ON (game_id)
        *,
        CASE WHEN abs(try_cast(home_score AS DOUBLE)) < 1e9 THEN trunc(home_score::DOUBLE)::BIGINT ELSE 0 END AS home,
        CASE WHEN abs(try_cast(away_score AS DOUBLE)) < 1e9 THEN trunc(away_score::DOUBLE)::BIGINT ELSE 0 END AS away
    FROM game_schedule
    WHERE fetched_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'
    ORDER BY fetched_at DESC
), old_log AS (
    SELECT
        game_id, season, game_date,
        unnest([home_team_id, away_team_id]) AS team_id, unnest([home, away]) AS own, unnest([away, home]) AS other
    FROM old_rows
    WHERE status = 'Final' AND game_date IS NOT NULL AND home_team_id <> away_team_id
), was AS (
    SELECT
        game_id, team_id, season, game_date,
        sum((sign(own - other) + 1) / 2) OVER recent AS last_n_wins,
        avg(own) OVER recent AS last_n_goals_scored,
        avg(other) OVER recent AS last_n_goals_conceded
    FROM old_log
    WINDOW recent AS (PARTITION BY team_id, season ORDER BY game_date, game_id ROWS 9 PRECEDING)
)
SELECT
    game_id, team_id,
    CASE WHEN was.game_id IS NULL THEN 'insert' WHEN now.game_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    coalesce(now.season, was.season) AS season,
    coalesce(now.game_date, was.game_date) AS game_date,
    coalesce(now.last_n_wins, was.last_n_wins) AS last_n_wins,
    coalesce(now.last_n_goals_scored, was.last_n_goals_scored) AS last_n_goals_scored,
    coalesce(now.last_n_goals_conceded, was.last_n_goals_conceded) AS last_n_goals_conceded
FROM was FULL JOIN rolling_form AS now USING (game_id, team_id)
WHERE was.season IS DISTINCT FROM now.season
    OR was.game_date <> now.game_date
    OR abs(was.last_n_wins - now.last_n_wins) > 1e-9
    OR abs(was.last_n_goals_scored - now.last_n_goals_scored) > 1e-9
    OR abs(was.last_n_goals_conceded - now.last_n_goals_conceded) > 1e-9
