-- A training matrix for each model's feature list.
-- uses: preprocess_model_data, listed_features
WITH candidates AS (
    SELECT
        game_id, home_win,
        COLUMNS(* EXCLUDE (
            game_id, game_date, home_team_id, away_team_id, home_score, away_score, season, total_score, score_diff,
            home_win
        ))::DOUBLE
    FROM preprocess_model_data
), cells AS (
    UNPIVOT candidates ON COLUMNS(* EXCLUDE (game_id, home_win)) INTO NAME feature VALUE amount
), found AS (
    SELECT * FROM listed_features WHERE feature IN (SELECT feature FROM cells)
), selection AS (
    SELECT *, false AS used_defaults FROM found
    UNION ALL
    SELECT DISTINCT model_name, feature_no, feature, true
    FROM feature_lists, unnest([
        'home_wins', 'home_losses', 'home_pts', 'home_goals_per_game', 'home_goals_against_per_game',
        'home_powerplay_pct', 'home_penalty_kill_pct', 'home_win_pct', 'away_wins', 'away_losses', 'away_pts',
        'away_goals_per_game', 'away_goals_against_per_game', 'away_powerplay_pct', 'away_penalty_kill_pct',
        'away_win_pct', 'home_last_n_wins', 'home_last_n_goals_scored', 'home_last_n_goals_conceded',
        'away_last_n_wins', 'away_last_n_goals_scored', 'away_last_n_goals_conceded'
    ]) WITH ORDINALITY AS defaults(feature, feature_no)
    WHERE model_name NOT IN (SELECT model_name FROM found)
)
SELECT
    model_name, game_id, used_defaults, count(*)::INT AS n_features,
    list(amount ORDER BY feature_no) AS feature_values, home_win
FROM selection JOIN cells USING (feature)
GROUP BY ALL
