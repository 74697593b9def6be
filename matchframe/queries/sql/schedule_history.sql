-- Every listing of a game, from all three sources.
-- uses: import_schedule_csv, flatten_schedule
SELECT 'stored' AS source, * REPLACE (
    CASE WHEN abs(try_cast(home_score AS DOUBLE)) < 1e9 THEN trunc(home_score::DOUBLE)::BIGINT ELSE 0 END AS home_score,
    CASE WHEN abs(try_cast(away_score AS DOUBLE)) < 1e9 THEN trunc(away_score::DOUBLE)::BIGINT ELSE 0 END AS away_score
)
FROM game_schedule
UNION ALL BY NAME
SELECT 'archive' AS source, * EXCLUDE (file_id, line_no, reject_reason)
FROM import_schedule_csv
WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT 'landed' AS source, * EXCLUDE (response_id, date_no, game_no) FROM flatten_schedule
