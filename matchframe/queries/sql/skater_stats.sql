-- The skaters with points per game.
-- uses: current_players
SELECT
    * REPLACE (
        coalesce(games, 0) AS games,
        coalesce(goals, 0) AS goals,
        coalesce(assists, 0) AS assists,
        coalesce(points, 0) AS points,
        coalesce(plus_minus, 0) AS plus_minus,
        if(isnan(save_pct), NULL, save_pct) AS save_pct,
        if(isnan(goals_against_avg), NULL, goals_against_avg) AS goals_against_avg
    ),
    if(games > 0, coalesce(points, 0) / games, 0) AS points_per_game
FROM current_players
WHERE position_type IS DISTINCT FROM 'Goalie'
