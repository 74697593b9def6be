-- Each game as last fetched, with numeric scores.
SELECT DISTINCT ON (game_id) * REPLACE (
    CASE WHEN abs(try_cast(home_score AS DOUBLE)) < 1e9 THEN trunc(home_score::DOUBLE)::BIGINT ELSE 0 END AS home_score,
    CASE WHEN abs(try_cast(away_score AS DOUBLE)) < 1e9 THEN trunc(away_score::DOUBLE)::BIGINT ELSE 0 END AS away_score
)
FROM game_schedule
ORDER BY fetched_at DESC
