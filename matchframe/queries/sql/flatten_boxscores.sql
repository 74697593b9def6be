-- One row per box-score response.
-- uses: response_documents
WITH sides AS (
    SELECT
        *,
        document -> '$.teams.home.teamStats.teamSkaterStats' AS home,
        document -> '$.teams.away.teamStats.teamSkaterStats' AS away
    FROM response_documents
    WHERE endpoint = 'boxscore'
), parsed AS (
    SELECT
        response_id, league_id, fetched_at, game_id,
        json_extract(home, 'goals') AS home_goals,
        json_extract(home, 'shots') AS home_shots,
        json_extract(home, 'hits') AS home_hits,
        json_extract(home, 'pim') AS home_pim,
        json_extract(home, 'powerPlayGoals') AS home_powerplay_goals,
        json_extract(home, 'powerPlayOpportunities') AS home_powerplay_opportunities,
        json_extract(home, 'faceOffWinPercentage') AS home_faceoff_win_pct,
        json_extract(home, 'blocked') AS home_blocks,
        json_extract(home, 'giveaways') AS home_giveaways,
        json_extract(home, 'takeaways') AS home_takeaways,
        json_extract(away, 'goals') AS away_goals,
        json_extract(away, 'shots') AS away_shots,
        json_extract(away, 'hits') AS away_hits,
        json_extract(away, 'pim') AS away_pim,
        json_extract(away, 'powerPlayGoals') AS away_powerplay_goals,
        json_extract(away, 'powerPlayOpportunities') AS away_powerplay_opportunities,
        json_extract(away, 'faceOffWinPercentage') AS away_faceoff_win_pct,
        json_extract(away, 'blocked') AS away_blocks,
        json_extract(away, 'giveaways') AS away_giveaways,
        json_extract(away, 'takeaways') AS away_takeaways
    FROM sides
), numbers AS (
    SELECT
        response_id, league_id, fetched_at, game_id,
        CASE WHEN abs(try_cast(json_extract_string(COLUMNS('^(home|away)_'), '$') AS DOUBLE))
                < CASE WHEN json_type(COLUMNS('^(home|away)_')) = 'VARCHAR' THEN 1e9 ELSE 2 ** 63 END
            THEN try_cast(json_extract_string(COLUMNS('^(home|away)_'), '$') AS DOUBLE) ELSE 0 END
    FROM parsed
)
SELECT
    response_id, league_id, fetched_at, game_id,
    trunc(COLUMNS('home_(goals|shots|hits|pim|powerplay)'))::BIGINT, home_faceoff_win_pct,
    trunc(COLUMNS('home_(blocks|giveaways|takeaways)'))::BIGINT,
    trunc(COLUMNS('away_(goals|shots|hits|pim|powerplay)'))::BIGINT, away_faceoff_win_pct,
    trunc(COLUMNS('away_(blocks|giveaways|takeaways)'))::BIGINT
FROM numbers
