-- The season figures of the teams that belong to a league.
-- uses: team_rates
SELECT *, CASE
    WHEN regexp_matches(conference, '[Ee][Aa][Ss][Tt]') THEN 'E'
    WHEN regexp_matches(conference, '[Ww][Ee][Ss][Tt]') THEN 'W'
END AS conference_code
FROM team_rates JOIN teams USING (team_id)
WHERE league_id IS NOT NULL
