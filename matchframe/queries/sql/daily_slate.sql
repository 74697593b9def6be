-- The picks of each model and league by day.
-- uses: pick_winners
SELECT
    model_name, league_id, game_date,
    row_number() OVER (PARTITION BY model_name, league_id ORDER BY game_date)::INT AS day_no,
    count(*) AS games,
    count(*) FILTER (predicted_winner = 'home') AS home_picks,
    string_agg(
        coalesce(away_team_name, 'TBD') || ' @ ' || coalesce(home_team_name, 'TBD'), '; ' ORDER BY game_id
    ) AS matchups
FROM pick_winners
GROUP BY model_name, league_id, game_date
