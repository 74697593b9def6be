-- Each league's figures for the requested season or its latest.
-- uses: league_figures
SELECT team_id, league_id, season, season <> '20242025' AS is_fallback, games_played, wins, pts
FROM league_figures
WHERE regexp_full_match(season, '[0-9]{8}')
QUALIFY rank() OVER (PARTITION BY league_id ORDER BY season = '20242025' DESC, season DESC) = 1
