-- Means over a team's last five games in any season.
-- uses: team_game_log, current_boxscores
SELECT
    game_id, team_id, game_date,
    avg(if(is_home, home_shots, away_shots)) OVER recent AS shots_last_5_avg,
    avg(if(is_home, home_hits, away_hits)) OVER recent AS hits_last_5_avg,
    avg(if(is_home, home_pim, away_pim)) OVER recent AS pim_last_5_avg,
    avg(if(is_home, home_faceoff_win_pct, away_faceoff_win_pct)) OVER recent AS faceoff_win_pct_last_5_avg
FROM team_game_log LEFT JOIN current_boxscores USING (game_id)
WINDOW recent AS (PARTITION BY team_id ORDER BY game_date, game_id ROWS 4 PRECEDING)
