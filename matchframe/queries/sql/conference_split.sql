-- The known teams of the east and the west in each season.
-- uses: league_figures
SELECT league_id, season, team_id, conference, division, conference_code, pts
FROM league_figures
WHERE conference_code IS NOT NULL
