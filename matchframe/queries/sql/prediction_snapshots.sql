-- What each run of each model covers.
SELECT
    model_name, run_ts,
    strftime(run_ts AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS file_timestamp,
    count(DISTINCT game_id) AS games,
    count(DISTINCT league_id) AS leagues,
    min(game_date) AS first_date,
    max(game_date) AS last_date,
    run_ts = max(run_ts) OVER (PARTITION BY model_name) AS is_latest
FROM game_forecasts
GROUP BY model_name, run_ts
