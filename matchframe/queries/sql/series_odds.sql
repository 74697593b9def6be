-- The odds of a series for every quoted matchup.
-- uses: series_outcomes
SELECT * FROM series_outcomes SEMI JOIN matchup_odds USING (season, home_team_id, away_team_id)
