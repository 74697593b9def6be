-- The goalies with their share of games won.
-- uses: current_players
SELECT
    * REPLACE (
        coalesce(games, 0) AS games,
        coalesce(wins, 0) AS wins,
        coalesce(losses, 0) AS losses,
        if(isfinite(save_pct), save_pct, 0) AS save_pct,
        if(isfinite(goals_against_avg), goals_against_avg, 0) AS goals_against_avg
    ),
    if(games > 0, coalesce(wins, 0) / games, 0) AS win_pct
FROM current_players
WHERE position_type = 'Goalie'
