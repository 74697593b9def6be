-- Every bracket with the favourite winning each series.
-- uses: playoff_bracket_setup, bracket_feeders, series_outcomes, conference_seeds
WITH RECURSIVE pairings AS (
    SELECT league_id, season, round_no, series_id, home_team_id, away_team_id
    FROM playoff_bracket_setup
    WHERE round_no = 1
    UNION ALL
    SELECT
        played.league_id, played.season, next.round_no, next.series_id,
        arg_max(team_id, (pts, team_id)), arg_min(team_id, (pts, team_id))
    FROM pairings AS played
    JOIN series_outcomes USING (season, home_team_id, away_team_id)
    JOIN conference_seeds AS seeds ON seeds.team_id = winner_id AND seeds.season = played.season
    JOIN bracket_feeders AS next
        ON next.round_no = played.round_no + 1 AND played.series_id IN (first_feeder, second_feeder)
    GROUP BY ALL
)
SELECT
    pairings.*, home_wins, away_wins, winner_id, true AS completed, home_win_probability,
    coalesce(team_name, 'Team ' || winner_id) AS winner_name
FROM pairings
JOIN series_outcomes USING (season, home_team_id, away_team_id)
JOIN teams ON team_id = winner_id
