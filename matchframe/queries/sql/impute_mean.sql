-- Box scores with gaps filled by the training games' means.
-- uses: train_test_split, current_boxscores
SELECT
    game_id, split,
    coalesce(COLUMNS('^(home|away)_'), avg(if(split = 'train', COLUMNS('^(home|away)_'), NULL)) OVER (), 0),
    (20 - list_count([*COLUMNS('^(home|away)_')]))::INT AS imputed_count
FROM train_test_split LEFT JOIN current_boxscores USING (game_id)
