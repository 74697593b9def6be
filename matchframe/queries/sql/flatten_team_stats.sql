-- One row per team response, from its first split with games played.
-- uses: response_documents
WITH first_played AS (
    SELECT response_id, league_id, fetched_at, team_id, season, split -> 'stat' AS stat
    FROM response_documents,
        unnest(json_extract(document, '$.teams[0].teamStats[0].splits[*]')) WITH ORDINALITY AS listed(split, split_no)
    WHERE endpoint = 'team_stats' AND try_cast(split ->> '$.stat.gamesPlayed' AS DOUBLE) BETWEEN 1 AND 999999999
    QUALIFY split_no = min(split_no) OVER (PARTITION BY response_id)
), parsed AS (
    SELECT *, [
        CASE WHEN abs(try_cast(stat ->> name AS DOUBLE)) < CASE WHEN json_type(json_extract(stat, name)) = 'VARCHAR' THEN 1e9 ELSE 2 ** 63 END
            THEN (stat ->> name)::DOUBLE ELSE 0 END
        FOR name IN [
            'gamesPlayed', 'wins', 'losses', 'ot', 'pts', 'goalsPerGame', 'goalsAgainstPerGame',
            'powerPlayPercentage', 'penaltyKillPercentage', 'shotsPerGame', 'shotsAllowed'
        ]
    ] AS numbers
    FROM first_played
)
SELECT
    response_id, league_id, fetched_at, team_id, season,
    trunc(numbers[1])::BIGINT AS games_played, trunc(numbers[2])::BIGINT AS wins,
    trunc(numbers[3])::BIGINT AS losses, trunc(numbers[4])::BIGINT AS ot_losses,
    trunc(numbers[5])::BIGINT AS pts, numbers[6] AS goals_per_game, numbers[7] AS goals_against_per_game,
    numbers[8] AS powerplay_pct, numbers[9] AS penalty_kill_pct, numbers[10] AS shots_per_game,
    numbers[11] AS shots_allowed
FROM parsed
