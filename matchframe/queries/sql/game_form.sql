-- Both teams' form on the row of each completed game.
-- uses: rolling_form
SELECT
    game_id, home.game_date, home.team_id AS home_team_id, away.team_id AS away_team_id, home.season,
    home.last_n_wins AS home_last_n_wins,
    home.last_n_goals_scored AS home_last_n_goals_scored,
    home.last_n_goals_conceded AS home_last_n_goals_conceded,
    away.last_n_wins AS away_last_n_wins,
    away.last_n_goals_scored AS away_last_n_goals_scored,
    away.last_n_goals_conceded AS away_last_n_goals_conceded
FROM rolling_form AS home JOIN rolling_form AS away USING (game_id)
WHERE home.is_home AND NOT away.is_home
