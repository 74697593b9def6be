-- How the top 16 and the seeds split between the conferences.
-- uses: league_figures, league_standings, conference_seeds
SELECT
    league_id, season,
    count(standing) FILTER (conference_code = 'E') AS top_east,
    count(standing) FILTER (conference_code = 'W') AS top_west,
    count(standing) FILTER (conference_code IS NULL) AS top_other,
    top_east = 8 AND top_west = 8 AS is_balanced,
    count(seed) FILTER (conference_code = 'E') AS seeded_east,
    count(seed) FILTER (conference_code = 'W') AS seeded_west,
    seeded_east = 8 AND seeded_west = 8 AS has_bracket
FROM league_figures
LEFT JOIN league_standings USING (league_id, season, team_id)
LEFT JOIN conference_seeds USING (league_id, season, team_id, conference_code)
GROUP BY league_id, season
