-- Box scores with gaps as 0, and their rates.
-- uses: current_boxscores
SELECT
    *,
    if(home_shots > 0, home_goals / home_shots, 0) AS home_shot_pct,
    if(away_shots > 0, away_goals / away_shots, 0) AS away_shot_pct,
    if(home_powerplay_opportunities > 0, home_powerplay_goals / home_powerplay_opportunities, 0) AS home_pp_pct,
    if(away_powerplay_opportunities > 0, away_powerplay_goals / away_powerplay_opportunities, 0) AS away_pp_pct
FROM (SELECT coalesce(COLUMNS(*), 0) FROM current_boxscores)
