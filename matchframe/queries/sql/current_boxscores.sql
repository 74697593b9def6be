-- Each box score as last fetched, with gaps as null.
SELECT DISTINCT ON (game_id) game_id, CASE WHEN isfinite(COLUMNS('^(home|away)_')) THEN COLUMNS('^(home|away)_') END
FROM game_stats
ORDER BY fetched_at DESC
