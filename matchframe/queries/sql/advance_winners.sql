-- Saved brackets with winners moved into the next round.
-- uses: bracket_feeders, team_rates
WITH arrivals AS (
    SELECT
        one.league_id, one.season, next.round_no, next.series_id,
        coalesce(two_figures.pts > one_figures.pts
            OR two_figures.pts = one_figures.pts AND two.winner_id > one.winner_id, false) AS is_swapped,
        if(is_swapped, two.winner_id, one.winner_id) AS new_home,
        if(is_swapped, one.winner_id, two.winner_id) AS new_away
    FROM bracket_feeders AS next
    JOIN playoff_brackets AS one ON one.round_no = next.round_no - 1 AND one.series_id = first_feeder
    JOIN playoff_brackets AS two ON two.round_no = next.round_no - 1 AND two.series_id = second_feeder
        AND two.league_id = one.league_id AND two.season = one.season
    LEFT JOIN team_rates AS one_figures ON one_figures.team_id = one.winner_id AND one_figures.season = one.season
    LEFT JOIN team_rates AS two_figures ON two_figures.team_id = two.winner_id AND two_figures.season = one.season
    WHERE one.completed AND two.completed AND one.winner_id IS NOT NULL AND two.winner_id IS NOT NULL
)
SELECT
    league_id, season, round_no, series_id,
    if(completed, home_team_id, coalesce(new_home, home_team_id)) AS home_team_id,
    if(completed, away_team_id, coalesce(new_away, away_team_id)) AS away_team_id,
    completed,
    NOT completed AND new_home IS NOT NULL AS filled
FROM playoff_brackets LEFT JOIN arrivals USING (league_id, season, round_no, series_id)
