-- The upcoming games' 32 features, null where a team has no row behind them.
-- uses: upcoming_games, team_rates, latest_form
WITH figures AS (
    SELECT * EXCLUDE (season) FROM team_rates WHERE season = (SELECT max(season) FROM team_stats)
), form AS (
    SELECT team_id, last_n_wins, last_n_goals_scored, last_n_goals_conceded FROM latest_form
)
SELECT * EXCLUDE (home_team_id, away_team_id)
FROM (SELECT game_id, home_team_id, away_team_id FROM upcoming_games)
LEFT JOIN (SELECT COLUMNS(*) AS 'home_\0' FROM figures) USING (home_team_id)
LEFT JOIN (SELECT COLUMNS(*) AS 'away_\0' FROM figures) USING (away_team_id)
LEFT JOIN (SELECT COLUMNS(*) AS 'home_\0' FROM form) USING (home_team_id)
LEFT JOIN (SELECT COLUMNS(*) AS 'away_\0' FROM form) USING (away_team_id)
