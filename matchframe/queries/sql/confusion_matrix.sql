-- Forecasts by true and predicted outcome.
-- uses: scored_forecasts
SELECT
    model_name, truth AS label, guess AS prediction,
    count(*) FILTER (cells.label = truth AND cells.prediction = guess) AS games
FROM (SELECT *, unnest([0, 0, 1, 1]) AS truth, unnest([0, 1, 0, 1]) AS guess FROM scored_forecasts) AS cells
GROUP BY model_name, truth, guess
