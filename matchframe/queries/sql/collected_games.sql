-- Each landed game as last listed.
-- uses: flatten_schedule
SELECT DISTINCT ON (game_id) * FROM flatten_schedule WHERE game_id IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC, date_no DESC, game_no DESC
