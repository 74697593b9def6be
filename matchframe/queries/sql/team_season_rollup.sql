-- Season figures computed from games and box scores.
-- uses: team_boxscore_log
SELECT
    team_id, season,
    count(*) AS games_played,
    count(*) FILTER (win = 1) AS wins,
    count(*) FILTER (win = 0) AS losses,
    count(*) FILTER (win = 0.5) AS ot_losses,
    2 * wins + ot_losses AS pts,
    avg(team_score) AS goals_per_game,
    avg(opponent_score) AS goals_against_per_game,
    sum(pp_goals_for) * if(sum(pp_for) > 0, 100 / sum(pp_for), 0) AS powerplay_pct,
    100 - sum(pp_goals_against) * if(sum(pp_against) > 0, 100 / sum(pp_against), 0) AS penalty_kill_pct,
    avg(shots_for) AS shots_per_game,
    avg(shots_against) AS shots_allowed
FROM team_boxscore_log
GROUP BY team_id, season
