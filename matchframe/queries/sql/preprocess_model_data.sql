-- Every completed game with 56 features in hindsight.
-- uses: clean_schedule, team_rates, game_form, boxscore_rates
WITH home AS (
    SELECT COLUMNS(*) AS 'home_\0' FROM team_rates
), away AS (
    SELECT COLUMNS(*) AS 'away_\0' FROM team_rates
), features AS (
    SELECT
        game_id,
        home.* EXCLUDE (home_team_id, home_season),
        away.* EXCLUDE (away_team_id, away_season),
        game_form.* EXCLUDE (game_id, game_date, home_team_id, away_team_id, season),
        boxscore_rates.* EXCLUDE (game_id)
    FROM game_form
    LEFT JOIN home ON home.home_team_id = game_form.home_team_id AND home_season = season
    LEFT JOIN away ON away.away_team_id = game_form.away_team_id AND away_season = season
    LEFT JOIN boxscore_rates USING (game_id)
)
SELECT * EXCLUDE (league_id, status, venue)
FROM clean_schedule JOIN (SELECT coalesce(COLUMNS(*), 0) FROM features) USING (game_id)
