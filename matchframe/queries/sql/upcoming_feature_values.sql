-- The upcoming games' features in long form.
-- uses: upcoming_features
SELECT *
FROM (SELECT game_id, COLUMNS(* EXCLUDE (game_id))::DOUBLE FROM upcoming_features)
UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (game_id))))
