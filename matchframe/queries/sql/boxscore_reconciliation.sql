-- Games and box scores that lack or contradict each other.
-- uses: clean_schedule, boxscore_rates
SELECT
    game_id,
    CASE
        WHEN box.game_id IS NULL THEN 'no_boxscore'
        WHEN game.game_id IS NULL THEN 'no_final_game'
        WHEN box.game_id IN (SELECT game_id FROM boxscore_rates WHERE COLUMNS('^(home|away)_') = 0) THEN 'blank'
        WHEN home_goals <> home_score OR away_goals <> away_score THEN 'goals_differ'
    END AS issue,
    home_score, away_score, home_goals, away_goals
FROM clean_schedule AS game FULL JOIN boxscore_rates AS box USING (game_id)
WHERE issue IS NOT NULL
