-- The final games with their box scores, once everything has landed.
-- uses: flatten_schedule, flatten_boxscores
WITH listings AS (
    SELECT DISTINCT ON (game_id) * FROM flatten_schedule WHERE game_id IS NOT NULL
    ORDER BY fetched_at DESC, response_id DESC, date_no DESC, game_no DESC
), boxes AS (
    SELECT DISTINCT ON (game_id) * EXCLUDE (response_id, league_id, fetched_at) FROM flatten_boxscores
    ORDER BY fetched_at DESC, response_id DESC
)
SELECT
    game_id, league_id, game_date, home_team_id, away_team_id, home_score, away_score, season,
    boxes.game_id IS NOT NULL AS has_boxscore, boxes.* EXCLUDE (game_id)
FROM listings LEFT JOIN boxes USING (game_id)
WHERE status = 'Final'
