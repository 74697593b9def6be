-- The 56 features as z-scores by the training games' figures.
-- uses: train_test_split, preprocess_model_data
WITH games AS (
    SELECT * EXCLUDE (home_team_id, away_team_id, home_score, away_score, home_win), home_win AS outcome
    FROM preprocess_model_data JOIN train_test_split USING (game_id)
)
SELECT
    game_id, split, outcome AS home_win,
    (COLUMNS('^(home|away)_') - avg(if(split = 'train', COLUMNS('^(home|away)_'), NULL)) OVER ())
        / coalesce(nullif(stddev_pop(if(split = 'train', COLUMNS('^(home|away)_'), NULL)) OVER (), 0), 1)
FROM games
WHERE EXISTS (SELECT 1 FROM train_test_split WHERE split = 'train')
