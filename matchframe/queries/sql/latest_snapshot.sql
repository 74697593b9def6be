-- The rows of the last run, with its stamp.
SELECT DISTINCT *, strftime(run_ts AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS file_timestamp
FROM game_forecasts
WHERE run_ts = (SELECT max(run_ts) FROM game_forecasts)
