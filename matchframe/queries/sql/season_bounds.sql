-- The span of every league's seasons.
-- uses: schedule_upsert
SELECT
    league_id, season,
    count(game_date) AS games,
    coalesce(min(game_date), make_date(season[1:4]::INT, 10, 1)) AS start_date,
    coalesce(max(game_date), make_date(season[1:4]::INT + 1, 6, 30)) AS end_date,
    games = 0 AS is_default
FROM (
    SELECT league_id, season FROM game_schedule
    UNION SELECT league_id, season FROM api_responses WHERE endpoint = 'schedule'
) LEFT JOIN schedule_upsert USING (league_id, season)
WHERE regexp_full_match(season, '[0-9]{8}')
GROUP BY league_id, season
