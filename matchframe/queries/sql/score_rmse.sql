-- The error of score forecasts per model, season and side.
-- uses: current_forecasts, clean_schedule
SELECT model_name, season, target, count(*) AS games, sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT
        model_name, season, unnest(['home_score', 'away_score']) AS target,
        unnest([predicted_home_score - home_score, predicted_away_score - away_score]) AS miss
    FROM current_forecasts JOIN clean_schedule USING (game_id)
)
WHERE isfinite(miss)
GROUP BY ALL
