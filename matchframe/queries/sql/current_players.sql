-- Each player's season figures as last fetched.
SELECT DISTINCT ON (player_id, team_id, season) * EXCLUDE (fetched_at) FROM player_stats ORDER BY fetched_at DESC
