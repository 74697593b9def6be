-- Each game's season by its date.
-- uses: current_games
SELECT
    game_id, game_date, season,
    year(game_date - INTERVAL 9 MONTH)::VARCHAR || year(game_date + INTERVAL 3 MONTH) AS derived_season,
    year(game_date - INTERVAL 8 MONTH)::VARCHAR || year(game_date + INTERVAL 4 MONTH) AS september_season,
    coalesce(season = derived_season, false) AS tag_matches
FROM current_games
