-- The teams without figures in one of their league's seasons.
-- uses: league_figures
SELECT league_id, season, team_id, team_name, conference
FROM (SELECT DISTINCT league_id, season FROM league_figures)
JOIN teams USING (league_id)
ANTI JOIN team_stats USING (team_id, season)
