-- The top 8 of each conference.
-- uses: league_figures
SELECT
    league_id, season, conference_code,
    row_number() OVER (PARTITION BY league_id, season, conference_code ORDER BY pts DESC, team_id)::INT AS seed,
    team_id, pts
FROM league_figures
WHERE conference_code IS NOT NULL
QUALIFY seed <= 8
