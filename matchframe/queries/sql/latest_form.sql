-- Form over each team's last ten games up to the as-of date.
-- uses: team_game_log
SELECT
    team_id, count(*) AS games_in_window, max(game_date) AS last_game_date,
    sum(win) AS last_n_wins, avg(team_score) AS last_n_goals_scored, avg(opponent_score) AS last_n_goals_conceded
FROM (
    SELECT * FROM team_game_log
    WHERE game_date <= DATE '2025-03-01'
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY game_date DESC, game_id DESC) <= 10
)
GROUP BY team_id
