-- Both views of every completed game.
-- uses: clean_schedule
SELECT
    game_id, home_team_id AS team_id, league_id, season, game_date, true AS is_home, away_team_id AS opponent_id,
    home_score AS team_score, away_score AS opponent_score, home_win AS win
FROM clean_schedule
UNION ALL
SELECT game_id, away_team_id, league_id, season, game_date, false, home_team_id, away_score, home_score, 1 - home_win
FROM clean_schedule
