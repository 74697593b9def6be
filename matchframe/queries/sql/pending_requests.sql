-- The needed requests that have no usable response, with their failed attempts.
-- uses: collected_games, flatten_teams, response_documents, rejected_responses
WITH listed_teams AS (
    SELECT DISTINCT ON (team_id) team_id, league_id FROM flatten_teams WHERE team_id IS NOT NULL
    ORDER BY fetched_at DESC, response_id DESC
), league_seasons AS (
    SELECT DISTINCT league_id, season FROM api_responses WHERE endpoint = 'schedule' AND season IS NOT NULL
), needed AS (
    SELECT 'boxscore' AS endpoint, league_id, season, game_id AS subject_id FROM collected_games WHERE status = 'Final'
    UNION
    SELECT unnest(['team_stats', 'roster']), league_id, season, team_id
    FROM listed_teams JOIN league_seasons USING (league_id)
    UNION
    SELECT 'player_stats', league_id, season, try_cast(id AS BIGINT)
    FROM response_documents, unnest(json_extract(document, '$.roster[*].person.id')) AS listed(id)
    WHERE endpoint = 'roster' AND season IS NOT NULL AND json_type(id) LIKE '%BIGINT' AND try_cast(id AS BIGINT) <> 0
), attempts AS (
    SELECT
        endpoint, season, fetched_at, response_id IN (SELECT response_id FROM rejected_responses) AS failed,
        CASE endpoint WHEN 'boxscore' THEN game_id WHEN 'player_stats' THEN player_id ELSE team_id END AS subject_id
    FROM api_responses
)
SELECT needed.*, count(failed) AS failed_attempts, max(fetched_at) AS last_attempt_at
FROM needed LEFT JOIN attempts
    ON attempts.endpoint = needed.endpoint AND attempts.subject_id = needed.subject_id
    AND (needed.endpoint = 'boxscore' OR attempts.season = needed.season)
GROUP BY ALL
HAVING coalesce(bool_and(failed), true)
