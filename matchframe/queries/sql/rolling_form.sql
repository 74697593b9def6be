-- Form over a team's last ten games of the season, at every game.
-- uses: team_game_log
SELECT
    game_id, team_id, season, game_date, is_home,
    count(*) OVER recent AS games_in_window,
    sum(win) OVER recent AS last_n_wins,
    avg(team_score) OVER recent AS last_n_goals_scored,
    avg(opponent_score) OVER recent AS last_n_goals_conceded
FROM team_game_log
WINDOW recent AS (PARTITION BY team_id, season ORDER BY game_date, game_id ROWS 9 PRECEDING)
