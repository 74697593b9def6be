-- What becomes of every entry of every usable response.
-- uses: response_documents, flatten_teams, flatten_schedule, flatten_boxscores, flatten_team_stats
-- uses: flatten_player_stats, collected_games
WITH rostered AS (
    SELECT
        league_id, response_id, fetched_at, team_id, season, entry_no,
        CASE WHEN json_type(entry, '$.person.id') LIKE '%BIGINT'
            THEN nullif(try_cast(entry ->> '$.person.id' AS BIGINT), 0) END AS player_id
    FROM response_documents, unnest(json_extract(document, '$.roster[*]')) WITH ORDINALITY AS listed(entry, entry_no)
    WHERE endpoint = 'roster'
), entries(source, league_id, response_id, fetched_at, place, row_key, is_ready) AS (
    SELECT 'teams', league_id, response_id, fetched_at, [entry_no], team_id::VARCHAR, true FROM flatten_teams
    UNION ALL
    SELECT 'game_schedule', league_id, response_id, fetched_at, [date_no, game_no], game_id::VARCHAR, true
    FROM flatten_schedule
    UNION ALL
    SELECT
        'game_stats', league_id, response_id, fetched_at, [], game_id::VARCHAR,
        game_id IN (SELECT game_id FROM collected_games WHERE status = 'Final')
    FROM flatten_boxscores
    UNION ALL
    SELECT 'team_stats', league_id, response_id, fetched_at, [], team_id || '/' || season, true FROM flatten_team_stats
    UNION ALL
    SELECT
        'roster_entries', league_id, response_id, fetched_at, [entry_no], player_id || '/' || team_id || '/' || season,
        player_id || '/' || season IN (SELECT player_id || '/' || season FROM flatten_player_stats)
    FROM rostered
    UNION ALL
    SELECT 'player_figures', league_id, response_id, fetched_at, [], player_id || '/' || season, true
    FROM response_documents WHERE endpoint = 'player_stats'
)
SELECT
    source, league_id, response_id, coalesce(array_to_string(place, '/'), '') AS position, row_key,
    CASE
        WHEN row_key IS NULL THEN 'no_key'
        WHEN row_number() OVER newest_first > 1 THEN 'superseded'
        WHEN is_ready THEN 'kept'
        ELSE 'waiting'
    END AS fate,
    CASE WHEN row_key IS NOT NULL THEN first_value(response_id) OVER newest_first END AS current_response_id
FROM entries
WINDOW newest_first AS (PARTITION BY source, row_key ORDER BY fetched_at DESC, response_id DESC, place DESC)
