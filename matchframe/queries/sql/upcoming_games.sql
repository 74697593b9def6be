-- The unfinished games of the coming week.
-- uses: current_games
SELECT
    game_id, league_id, game_date, home_team_id, away_team_id, status, venue, season,
    (game_date - DATE '2025-03-01')::INT AS days_ahead
FROM current_games
WHERE days_ahead BETWEEN 0 AND 7 AND home_team_id <> away_team_id AND status IS DISTINCT FROM 'Final'
