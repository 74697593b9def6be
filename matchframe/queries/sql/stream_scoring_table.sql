-- The upcoming games with the time of their last fetch and their features.
-- uses: prediction_table
SELECT
    game_id, game_date, home_team_id, away_team_id, fetched_at,
    prediction_table.* EXCLUDE (game_id, game_date, home_team_id, away_team_id, season)
FROM prediction_table
JOIN (SELECT game_id, max(fetched_at) AS fetched_at FROM game_schedule GROUP BY game_id) USING (game_id)
