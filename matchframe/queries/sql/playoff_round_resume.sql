-- Saved brackets after playing their first and second rounds.
-- uses: bracket_feeders, team_rates, series_outcomes
WITH after_first AS (
    SELECT
        league_id, series.season, round_no, series_id, series.home_team_id, series.away_team_id,
        coalesce(outcome.home_wins, series.home_wins) AS home_wins,
        coalesce(outcome.away_wins, series.away_wins) AS away_wins,
        coalesce(outcome.winner_id, series.winner_id) AS winner_id,
        completed OR outcome.winner_id IS NOT NULL AS completed,
        outcome.winner_id IS NOT NULL AS decided_now
    FROM playoff_brackets AS series
    LEFT JOIN series_outcomes AS outcome ON outcome.season = if(round_no = 1 AND NOT completed, series.season, NULL)
        AND outcome.home_team_id = series.home_team_id AND outcome.away_team_id = series.away_team_id
), arrivals AS (
    SELECT
        one.league_id, one.season, next.round_no, next.series_id,
        coalesce(two_figures.pts > one_figures.pts
            OR two_figures.pts = one_figures.pts AND two.winner_id > one.winner_id, false) AS is_swapped,
        if(is_swapped, two.winner_id, one.winner_id) AS new_home,
        if(is_swapped, one.winner_id, two.winner_id) AS new_away
    FROM bracket_feeders AS next
    JOIN after_first AS one ON one.round_no = next.round_no - 1 AND one.series_id = first_feeder
    JOIN after_first AS two ON two.round_no = next.round_no - 1 AND two.series_id = second_feeder
        AND two.league_id = one.league_id AND two.season = one.season
    LEFT JOIN team_rates AS one_figures ON one_figures.team_id = one.winner_id AND one_figures.season = one.season
    LEFT JOIN team_rates AS two_figures ON two_figures.team_id = two.winner_id AND two_figures.season = one.season
    WHERE one.completed AND two.completed AND one.winner_id IS NOT NULL AND two.winner_id IS NOT NULL
        AND next.round_no = 2
), filled AS (
    SELECT after_first.* REPLACE (
        if(completed, home_team_id, coalesce(new_home, home_team_id)) AS home_team_id,
        if(completed, away_team_id, coalesce(new_away, away_team_id)) AS away_team_id
    )
    FROM after_first LEFT JOIN arrivals USING (league_id, season, round_no, series_id)
)
SELECT
    league_id, series.season, round_no, series_id, series.home_team_id, series.away_team_id,
    coalesce(outcome.home_wins, series.home_wins) AS home_wins,
    coalesce(outcome.away_wins, series.away_wins) AS away_wins,
    coalesce(outcome.winner_id, series.winner_id) AS winner_id,
    completed OR outcome.winner_id IS NOT NULL AS completed,
    decided_now OR outcome.winner_id IS NOT NULL AS decided_now
FROM filled AS series
LEFT JOIN series_outcomes AS outcome ON outcome.season = if(round_no = 2 AND NOT completed, series.season, NULL)
    AND outcome.home_team_id = series.home_team_id AND outcome.away_team_id = series.away_team_id
