-- Forecasts as picks, with rounded scores and names.
-- uses: current_forecasts
WITH rounded AS (
    SELECT * REPLACE (
        if(isfinite(predicted_home_score), round_even(predicted_home_score * 10, 0) / 10, NULL) AS predicted_home_score,
        if(isfinite(predicted_away_score), round_even(predicted_away_score * 10, 0) / 10, NULL) AS predicted_away_score
    )
    FROM current_forecasts
    WHERE isfinite(win_probability) AND win_probability BETWEEN 0 AND 1
)
SELECT
    model_name, game_id, rounded.league_id, game_date, home_team_id, away_team_id,
    if(win_probability >= 0.5, 'home', 'away') AS predicted_winner,
    win_probability, predicted_home_score, predicted_away_score,
    predicted_home_score + predicted_away_score AS predicted_total,
    1 - win_probability AS away_win_probability,
    greatest(win_probability, 1 - win_probability) AS winner_probability,
    coalesce(home.team_name, 'Team ' || home_team_id) AS home_team_name,
    coalesce(away.team_name, 'Team ' || away_team_id) AS away_team_name,
    if(win_probability >= 0.5, home_team_name, away_team_name) AS winner_name
FROM rounded
LEFT JOIN teams AS home ON home.team_id = home_team_id
LEFT JOIN teams AS away ON away.team_id = away_team_id
