-- One line of status text per series.
WITH worded AS (
    SELECT
        series.*,
        coalesce(home.team_name, 'Team ' || home_team_id, 'TBD') AS home_name,
        coalesce(away.team_name, 'Team ' || away_team_id, 'TBD') AS away_name,
        coalesce(home.team_abbrev, 'T' || home_team_id, 'TBD') AS home_abbrev,
        coalesce(away.team_abbrev, 'T' || away_team_id, 'TBD') AS away_abbrev,
        CASE
            WHEN completed AND winner_id IS NULL THEN 'Series {0}: {1} vs {2} - No winner determined'
            WHEN completed AND winner_id = home_team_id THEN '{1} defeats {2}, {3}-{4}'
            WHEN completed THEN '{2} defeats {1}, {3}-{4}'
            WHEN home_team_id IS NULL OR away_team_id IS NULL THEN 'Series {0}: {1} vs {2} - Waiting for teams'
            ELSE 'Series {0}: {1} vs {2} - Prediction pending'
        END AS wording
    FROM playoff_brackets AS series
    LEFT JOIN teams AS home ON home.team_id = home_team_id
    LEFT JOIN teams AS away ON away.team_id = away_team_id
)
SELECT
    league_id, season, round_no, series_id,
    format(wording, series_id, home_name, away_name, home_wins, away_wins) AS label,
    format(wording, series_id, home_abbrev, away_abbrev, home_wins, away_wins) AS short_label
FROM worded
