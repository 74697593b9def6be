-- The top 16 of every league and season.
-- uses: league_figures
SELECT
    league_id, season, row_number() OVER (PARTITION BY league_id, season ORDER BY pts DESC, team_id)::INT AS standing,
    team_id, team_name, conference, division, games_played, wins, pts
FROM league_figures
QUALIFY standing <= 16
