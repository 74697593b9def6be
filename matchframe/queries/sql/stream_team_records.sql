-- The standings, once everything has landed.
-- uses: team_game_log
SELECT
    league_id, season, team_id,
    count(*) AS games_played,
    count(*) FILTER (win = 1) AS wins,
    count(*) FILTER (win = 0) AS losses,
    count(*) FILTER (win = 0.5) AS ot_losses,
    2 * wins + ot_losses AS pts,
    sum(team_score)::BIGINT AS goals_for,
    sum(opponent_score)::BIGINT AS goals_against,
    row_number() OVER (PARTITION BY league_id, season ORDER BY sum(win) DESC, team_id)::INT AS standing
FROM team_game_log
GROUP BY league_id, season, team_id
