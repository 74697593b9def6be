-- One row per roster entry with figures in the player's last response.
-- uses: response_documents
WITH entries AS (
    SELECT
        response_id, entry_no::INT AS entry_no, league_id, fetched_at,
        CASE WHEN json_type(entry, '$.person.id') LIKE '%BIGINT' THEN (entry ->> '$.person.id')::BIGINT END AS player_id,
        coalesce(entry ->> '$.person.fullName', '') AS player_name,
        team_id,
        coalesce(entry ->> '$.position.name', '') AS position_name,
        coalesce(entry ->> '$.position.type', '') AS position_type,
        season,
        coalesce(entry ->> '$.position.code', '') AS position_code
    FROM response_documents, unnest(json_extract(document, '$.roster[*]')) WITH ORDINALITY AS listed(entry, entry_no)
    WHERE endpoint = 'roster'
), last_answers AS (
    SELECT * FROM response_documents
    WHERE endpoint = 'player_stats'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY fetched_at DESC, response_id DESC) = 1
), first_splits AS (
    SELECT player_id, season, split -> 'stat' AS stat
    FROM last_answers, unnest(json_extract(document, '$.stats[0].splits[*]')) WITH ORDINALITY AS listed(split, split_no)
    WHERE (split ->> 'season') = season
    QUALIFY split_no = min(split_no) OVER (PARTITION BY response_id)
), figures AS (
    SELECT player_id, season, [
        CASE WHEN abs(try_cast(stat ->> name AS DOUBLE)) < CASE WHEN json_type(json_extract(stat, name)) = 'VARCHAR' THEN 1e9 ELSE 2 ** 63 END
            THEN (stat ->> name)::DOUBLE ELSE 0 END
        FOR name IN [
            'games', 'goals', 'assists', 'points', 'plusMinus', 'wins', 'losses', 'savePercentage', 'goalAgainstAverage'
        ]
    ] AS numbers
    FROM first_splits
    WHERE len(json_keys(stat)) > 0
)
SELECT
    entries.*,
    trunc(numbers[1])::BIGINT AS games,
    CASE WHEN position_type <> 'Goalie' THEN trunc(numbers[2])::BIGINT END AS goals,
    CASE WHEN position_type <> 'Goalie' THEN trunc(numbers[3])::BIGINT END AS assists,
    CASE WHEN position_type <> 'Goalie' THEN trunc(numbers[4])::BIGINT END AS points,
    CASE WHEN position_type <> 'Goalie' THEN trunc(numbers[5])::BIGINT END AS plus_minus,
    CASE WHEN position_type = 'Goalie' THEN trunc(numbers[6])::BIGINT END AS wins,
    CASE WHEN position_type = 'Goalie' THEN trunc(numbers[7])::BIGINT END AS losses,
    CASE WHEN position_type = 'Goalie' THEN numbers[8] END AS save_pct,
    CASE WHEN position_type = 'Goalie' THEN numbers[9] END AS goals_against_avg
FROM entries JOIN figures USING (player_id, season)
WHERE player_id <> 0
