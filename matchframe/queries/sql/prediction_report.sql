-- The picks as lines of text.
-- uses: pick_winners
WITH named AS (
    SELECT
        *, coalesce(home_team_name, 'TBD') AS home, coalesce(away_team_name, 'TBD') AS away,
        round_even(win_probability * 1000, 0) AS permille
    FROM pick_winners
)
SELECT
    model_name, game_id, league_id, game_date,
    row_number() OVER (PARTITION BY model_name, league_id ORDER BY game_date, game_id)::INT AS line_no,
    away || ' @ ' || home AS matchup,
    printf('%s %.1f - %.1f %s', away, predicted_away_score, predicted_home_score, home) AS score_line,
    printf(
        '%s (%.1f%% probability)',
        coalesce(winner_name, 'TBD'), if(predicted_winner = 'home', permille, 1000 - permille) / 10
    ) AS winner_line,
    printf('%.1f goals', predicted_total) AS total_line
FROM named
