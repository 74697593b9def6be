-- Each model's weekly accuracy, once everything has landed.
-- uses: scored_forecasts
SELECT
    model_name, date_trunc('week', game_date)::DATE AS week_start,
    count(*) AS games, count(*) FILTER (label = prediction) AS correct, correct / games AS accuracy
FROM scored_forecasts
GROUP BY model_name, week_start
