-- Usable forecasts of decided games, with label and prediction.
-- uses: current_forecasts, clean_schedule
SELECT
    model_name, game.league_id, season, game.game_date, win_probability,
    home_win::INT AS label, (win_probability >= 0.5)::INT AS prediction
FROM current_forecasts JOIN clean_schedule AS game USING (game_id)
WHERE isfinite(win_probability) AND win_probability BETWEEN 0 AND 1 AND home_win <> 0.5
