-- The unusable responses, and whether their request was ever answered.
-- uses: flatten_team_stats
WITH judged AS (
    SELECT *, CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN NOT json_valid(payload) THEN 'malformed'
        WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
        WHEN endpoint = 'team_stats' AND response_id NOT IN (SELECT response_id FROM flatten_team_stats) THEN 'no_stats'
    END AS reason
    FROM api_responses
)
SELECT
    response_id, endpoint, league_id, reason,
    bool_and(reason IS NOT NULL)
        OVER (PARTITION BY endpoint, league_id, season, team_id, game_id, player_id) AS needs_refetch
FROM judged
QUALIFY reason IS NOT NULL
