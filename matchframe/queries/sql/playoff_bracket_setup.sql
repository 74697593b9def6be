-- The 15 series of every full bracket.
-- uses: conference_seeds
WITH seeds AS (
    SELECT * FROM conference_seeds QUALIFY count(*) OVER (PARTITION BY league_id, season) = 16
), series AS (
    SELECT
        league_id, season, 1 AS round_no, conference_code || better.seed AS series_id,
        better.team_id AS home_team_id, worse.team_id AS away_team_id
    FROM seeds AS better JOIN seeds AS worse USING (league_id, season, conference_code)
    WHERE better.seed <= 4 AND worse.seed = 9 - better.seed
    UNION
    SELECT league_id, season, unnest([2, 2, 2, 2, 3, 3, 4]), unnest(['E1', 'E2', 'W1', 'W2', 'E', 'W', 'F']), NULL, NULL
    FROM seeds
)
SELECT
    series.*, 0::BIGINT AS home_wins, 0::BIGINT AS away_wins, NULL::BIGINT AS winner_id, false AS completed,
    coalesce(home.team_name, 'Team ' || home_team_id) AS home_team_name,
    coalesce(away.team_name, 'Team ' || away_team_id) AS away_team_name,
    coalesce(home.team_abbrev, 'T' || home_team_id) AS home_team_abbrev,
    coalesce(away.team_abbrev, 'T' || away_team_id) AS away_team_abbrev
FROM series
LEFT JOIN teams AS home ON home.team_id = home_team_id
LEFT JOIN teams AS away ON away.team_id = away_team_id
