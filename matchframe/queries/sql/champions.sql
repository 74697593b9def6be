-- The winners of decided finals.
SELECT
    series.league_id, season, winner_id AS champion_id,
    coalesce(team_name, 'Team ' || winner_id) AS champion_name,
    coalesce(team_abbrev, 'T' || winner_id) AS champion_abbrev
FROM playoff_brackets AS series LEFT JOIN teams ON team_id = winner_id
WHERE round_no = 4 AND series_id = 'F' AND completed AND winner_id IS NOT NULL
