-- The upcoming games' features in each model's order.
-- uses: upcoming_games, upcoming_feature_values, listed_features
SELECT
    model_name, game_id, feature_no, feature, coalesce(amount, 0) AS feature_value, own.game_id IS NULL AS is_absent
FROM (SELECT game_id, unnest((SELECT list(entry) FROM listed_features AS entry), recursive := true) FROM upcoming_games)
LEFT JOIN upcoming_feature_values AS own USING (game_id, feature)
