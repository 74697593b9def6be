-- Which rounds are finished and which can be played.
SELECT
    league_id, season, round_no,
    count(*) AS series_count,
    count(*) FILTER (completed) AS completed_count,
    bool_and(completed) AS round_complete,
    NOT bool_and(completed) AND NOT EXISTS (
        SELECT 1 FROM playoff_brackets AS earlier
        WHERE earlier.league_id = own.league_id AND earlier.season = own.season
            AND earlier.round_no = own.round_no - 1 AND NOT earlier.completed
    ) AS playable
FROM playoff_brackets AS own
GROUP BY league_id, season, round_no
