-- The upcoming games' model inputs, with league averages for what is unavailable.
-- uses: upcoming_games, upcoming_feature_values, listed_features
WITH neutral AS (
    SELECT feature, CASE
        WHEN NOT bool_or(model_name = 'win') THEN if(regexp_matches(feature, 'shots_per_game|shots_allowed'), 30, 0)
        WHEN contains(feature, 'win_pct') THEN 0.5
        WHEN contains(feature, 'goals_per_game') THEN 3
        WHEN contains(feature, 'goals_against_per_game') THEN 2.8
        WHEN contains(feature, 'powerplay_pct') THEN 20
        WHEN contains(feature, 'penalty_kill_pct') THEN 80
        WHEN contains(feature, 'last_n_wins') THEN 2.5
        WHEN contains(feature, 'last_n_goals_scored') THEN 3
        WHEN contains(feature, 'last_n_goals_conceded') THEN 2.8
        WHEN contains(feature, 'wins') THEN 41
        WHEN contains(feature, 'losses') THEN 41
        WHEN contains(feature, 'pts') THEN 90
        ELSE 0
    END::DOUBLE AS stand_in
    FROM listed_features
    WHERE model_name IN ('win', 'score') AND feature IS NOT NULL
    GROUP BY feature
)
SELECT game_id, feature, coalesce(amount, stand_in) AS feature_value, amount IS NULL AS is_default
FROM (SELECT game_id, unnest((SELECT list(neutral) FROM neutral), recursive := true) FROM upcoming_games)
LEFT JOIN upcoming_feature_values USING (game_id, feature)
