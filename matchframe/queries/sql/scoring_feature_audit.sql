-- Each league's features for the coming week, beside those of the training games.
-- uses: train_test_split, pregame_features, prediction_table, upcoming_games
WITH training AS (
    UNPIVOT (
        SELECT COLUMNS('^(home|away)_')::DOUBLE
        FROM (
            SELECT * EXCLUDE (home_team_id, away_team_id, home_score, away_score, home_win)
            FROM pregame_features JOIN train_test_split USING (game_id)
            WHERE split = 'train')
    ) ON COLUMNS(*) INTO NAME feature VALUE value
), profile AS (
    SELECT
        feature, count(*) AS games, avg(value) AS train_mean, min(value) AS lowest, max(value) AS highest,
        if(lowest = highest, 0, stddev_pop(value)) AS train_deviation
    FROM training
    GROUP BY feature
), scoring AS (
    UNPIVOT (
        SELECT league_id, COLUMNS('^(home|away)_')::DOUBLE
        FROM (SELECT * EXCLUDE (home_team_id, away_team_id) FROM prediction_table)
        JOIN (SELECT game_id, league_id FROM upcoming_games) USING (game_id)
    ) ON COLUMNS(* EXCLUDE (league_id)) INTO NAME feature VALUE value
)
SELECT
    league_id, feature, coalesce(games, 0) AS train_rows, train_mean, train_deviation,
    count(*) AS scoring_rows,
    avg(value) AS scoring_mean,
    count(*) FILTER (value = 0) AS zero_rows,
    sum((lowest - value > 1e-9 OR value - highest > 1e-9)::INT)::BIGINT AS outside_rows,
    (scoring_mean - train_mean) / if(train_deviation = 0, 1, train_deviation) AS mean_shift
FROM scoring LEFT JOIN profile USING (feature)
GROUP BY league_id, feature, games, train_mean, train_deviation
