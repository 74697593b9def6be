-- The teams that played in each league and season.
-- uses: team_game_log
SELECT league_id, season, team_id, count(*) FILTER (is_home) AS home_games, count(*) FILTER (NOT is_home) AS away_games
FROM team_game_log
GROUP BY ALL
