-- The completed games with their outcome.
-- uses: current_games
SELECT
    * EXCLUDE (fetched_at),
    home_score + away_score AS total_score,
    home_score - away_score AS score_diff,
    (sign(home_score - away_score) + 1) / 2 AS home_win
FROM current_games
WHERE status = 'Final' AND game_date IS NOT NULL AND home_team_id <> away_team_id
