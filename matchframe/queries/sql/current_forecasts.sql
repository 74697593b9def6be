-- Each model's last forecast of each game.
SELECT DISTINCT ON (model_name, game_id) * FROM game_forecasts ORDER BY run_ts DESC
