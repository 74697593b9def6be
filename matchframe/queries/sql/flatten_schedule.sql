-- One row per listed game.
-- uses: response_documents
WITH days AS (
    SELECT response_id, league_id, fetched_at, season, day, date_no
    FROM response_documents, unnest(json_extract(document, '$.dates[*]')) WITH ORDINALITY AS listed(day, date_no)
    WHERE endpoint = 'schedule'
), games AS (
    SELECT
        * EXCLUDE (day), day ->> 'date' AS day,
        game -> 'gamePk' AS id, game -> '$.teams.home.team.id' AS home_id, game -> '$.teams.away.team.id' AS away_id,
        game ->> '$.teams.home.score' AS home, game ->> '$.teams.away.score' AS away
    FROM days, unnest(json_extract(day, '$.games[*]')) WITH ORDINALITY AS listed(game, game_no)
)
SELECT
    response_id, date_no::INT AS date_no, game_no::INT AS game_no, league_id, fetched_at,
    CASE WHEN json_type(id) LIKE '%BIGINT' THEN try_cast(id AS BIGINT) END AS game_id,
    CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_cast(day AS DATE) END AS game_date,
    CASE WHEN json_type(home_id) LIKE '%BIGINT' THEN try_cast(home_id AS BIGINT) END AS home_team_id,
    CASE WHEN json_type(away_id) LIKE '%BIGINT' THEN try_cast(away_id AS BIGINT) END AS away_team_id,
    CASE WHEN abs(try_cast(home AS DOUBLE))
            < CASE WHEN json_type(game, '$.teams.home.score') = 'VARCHAR' THEN 1e9 ELSE 2 ** 63 END
        THEN trunc(home::DOUBLE)::BIGINT ELSE 0 END AS home_score,
    CASE WHEN abs(try_cast(away AS DOUBLE))
            < CASE WHEN json_type(game, '$.teams.away.score') = 'VARCHAR' THEN 1e9 ELSE 2 ** 63 END
        THEN trunc(away::DOUBLE)::BIGINT ELSE 0 END AS away_score,
    game ->> '$.status.abstractGameState' AS status,
    coalesce(game ->> '$.venue.name', '') AS venue,
    coalesce(season, 'unknown') AS season
FROM games
