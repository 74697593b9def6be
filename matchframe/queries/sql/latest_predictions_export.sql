-- Each league's last run of every model, with team names.
SELECT DISTINCT
    run.league_id, model_name,
    strftime(run_ts AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS file_timestamp,
    game_id, game_date, home_team_id, away_team_id,
    CASE WHEN isfinite(COLUMNS('probability|predicted')) THEN COLUMNS('probability|predicted') END,
    coalesce(home.team_name, 'Team ' || home_team_id) AS home_team,
    coalesce(away.team_name, 'Team ' || away_team_id) AS away_team,
    coalesce(home.team_abbrev, 'T' || home_team_id) AS home_team_abbrev,
    coalesce(away.team_abbrev, 'T' || away_team_id) AS away_team_abbrev
FROM (SELECT * FROM game_forecasts QUALIFY run_ts = max(run_ts) OVER (PARTITION BY league_id, model_name)) AS run
LEFT JOIN teams AS home ON home.team_id = home_team_id
LEFT JOIN teams AS away ON away.team_id = away_team_id
