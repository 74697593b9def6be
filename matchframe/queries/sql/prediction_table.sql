-- The upcoming games with their features, gaps as 0.
-- uses: upcoming_games, upcoming_features
SELECT
    game_id, game_date, home_team_id, away_team_id, (SELECT max(season) FROM team_stats) AS season,
    features.* EXCLUDE (game_id)
FROM upcoming_games JOIN (SELECT coalesce(COLUMNS(*), 0) FROM upcoming_features) AS features USING (game_id)
