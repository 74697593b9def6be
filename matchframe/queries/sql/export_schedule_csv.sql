-- The completed games after a round trip through CSV, which has no empty text.
-- uses: clean_schedule
SELECT
    game_id, league_id, game_date, home_team_id, away_team_id, home_score, away_score,
    nullif(venue, '') AS venue, nullif(season, '') AS season
FROM clean_schedule
