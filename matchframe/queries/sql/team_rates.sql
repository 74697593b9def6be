-- Season figures as last fetched, with gaps as 0, and their rates.
WITH last_fetch AS (
    SELECT DISTINCT ON (team_id, season) * EXCLUDE (fetched_at) FROM team_stats ORDER BY fetched_at DESC
), cleaned AS (
    SELECT team_id, season, if(isfinite(COLUMNS(* EXCLUDE (team_id, season))), COLUMNS(* EXCLUDE (team_id, season)), 0)
    FROM last_fetch
)
SELECT
    *,
    if(games_played > 0, wins / games_played, 0) AS win_pct,
    if(games_played > 0, pts / (2 * games_played), 0) AS points_pct
FROM cleaned
