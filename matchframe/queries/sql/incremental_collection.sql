-- Every row of the raw tables and the rejects after all responses, by its key.
-- uses: flatten_teams, collected_games, flatten_boxscores, flatten_team_stats, flatten_player_stats
-- uses: rejected_responses
SELECT
    'game_schedule' AS table_name, game_id::VARCHAR AS row_key, league_id, response_id,
    status, NULL::BIGINT AS games, NULL::BOOLEAN AS needs_refetch
FROM collected_games
UNION ALL (
    SELECT DISTINCT ON (team_id) 'teams', team_id::VARCHAR, league_id, response_id, NULL, NULL, NULL
    FROM flatten_teams WHERE team_id IS NOT NULL
    ORDER BY fetched_at DESC, response_id DESC
) UNION ALL (
    SELECT DISTINCT ON (game_id) 'game_stats', game_id::VARCHAR, league_id, response_id, NULL, NULL, NULL
    FROM flatten_boxscores WHERE game_id IN (SELECT game_id FROM collected_games WHERE status = 'Final')
    ORDER BY fetched_at DESC, response_id DESC
) UNION ALL (
    SELECT DISTINCT ON (team_id, season)
        'team_stats', concat_ws('/', team_id, season), league_id, response_id, NULL, NULL, NULL
    FROM flatten_team_stats WHERE team_id IS NOT NULL AND season IS NOT NULL
    ORDER BY fetched_at DESC, response_id DESC
) UNION ALL (
    SELECT DISTINCT ON (player_id, team_id, season)
        'player_stats', concat_ws('/', player_id, team_id, season), league_id, response_id, NULL, games, NULL
    FROM flatten_player_stats WHERE team_id IS NOT NULL
    ORDER BY fetched_at DESC, response_id DESC
) UNION ALL
SELECT 'rejects', response_id::VARCHAR, league_id, response_id, NULL, NULL, needs_refetch FROM rejected_responses
