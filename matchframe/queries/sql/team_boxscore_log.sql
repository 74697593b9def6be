-- The game log with each side's own and opposing box-score counts.
-- uses: team_game_log, boxscore_rates
SELECT
    team_game_log.*,
    if(is_home, home_shots, away_shots) AS shots_for,
    if(is_home, away_shots, home_shots) AS shots_against,
    if(is_home, home_powerplay_goals, away_powerplay_goals) AS pp_goals_for,
    if(is_home, away_powerplay_goals, home_powerplay_goals) AS pp_goals_against,
    if(is_home, home_powerplay_opportunities, away_powerplay_opportunities) AS pp_for,
    if(is_home, away_powerplay_opportunities, home_powerplay_opportunities) AS pp_against
FROM team_game_log LEFT JOIN boxscore_rates USING (game_id)
