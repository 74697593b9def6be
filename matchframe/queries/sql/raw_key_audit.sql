-- Repeats, superseded rows and orphans per raw table.
-- uses: current_games
WITH keyed AS (
    SELECT
        'game_schedule' AS table_name, game_id::VARCHAR AS row_key, fetched_at,
        game_id NOT IN (
            SELECT game_id FROM current_games
            WHERE home_team_id IN (SELECT team_id FROM teams) AND away_team_id IN (SELECT team_id FROM teams)
        ) AS is_orphan
    FROM game_schedule
    UNION ALL
    SELECT 'game_stats', game_id::VARCHAR, fetched_at, game_id NOT IN (SELECT game_id FROM game_schedule)
    FROM game_stats
    UNION ALL
    SELECT 'team_stats', concat_ws(':', team_id, season), fetched_at, team_id NOT IN (SELECT team_id FROM teams)
    FROM team_stats
    UNION ALL
    SELECT
        'player_stats', concat_ws(':', player_id, team_id, season), fetched_at,
        team_id NOT IN (SELECT team_id FROM teams)
    FROM player_stats
), fetches AS (
    SELECT *, count(*) AS copies FROM keyed GROUP BY ALL
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS total_rows,
    count(DISTINCT row_key) AS distinct_keys,
    total_rows - count(row_key) AS repeated_rows,
    count(row_key) - distinct_keys AS superseded_rows,
    count(DISTINCT row_key) FILTER (is_orphan) AS orphan_keys
FROM unnest(['game_schedule', 'game_stats', 'team_stats', 'player_stats']) AS audited(table_name)
LEFT JOIN fetches USING (table_name)
GROUP BY table_name
