-- The newest stored or landed row of every game.
-- uses: current_games, flatten_schedule
SELECT DISTINCT ON (game_id)
    game_id, league_id, game_date, home_team_id, away_team_id, home_score, away_score, status, venue, season,
    fetched_at,
    CASE
        WHEN game_id NOT IN (SELECT game_id FROM game_schedule) THEN 'inserted'
        WHEN response_id IS NOT NULL THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM (SELECT * FROM current_games UNION ALL BY NAME SELECT * FROM flatten_schedule)
WHERE game_id IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC NULLS LAST, date_no DESC, game_no DESC
