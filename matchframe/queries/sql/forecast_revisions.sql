-- What each run of a model for a league changed against that model's run for the league before.
WITH said AS (
    SELECT DISTINCT
        model_name, league_id, run_ts, game_id, game_date, home_team_id, away_team_id,
        CASE WHEN win_probability BETWEEN 0 AND 1 THEN win_probability END AS chance,
        dense_rank() OVER (PARTITION BY model_name, league_id ORDER BY run_ts) AS run_no
    FROM game_forecasts
), compared AS (
    SELECT
        model_name, league_id, runs.run_ts, game_id,
        CASE
            WHEN earlier.run_ts IS NULL THEN 'added'
            WHEN later.run_ts IS NULL AND earlier.game_date < runs.run_ts::DATE THEN 'expired'
            WHEN later.run_ts IS NULL THEN 'withdrawn'
            WHEN later.game_date IS DISTINCT FROM earlier.game_date
                OR later.home_team_id IS DISTINCT FROM earlier.home_team_id
                OR later.away_team_id IS DISTINCT FROM earlier.away_team_id THEN 'rescheduled'
            WHEN (later.chance >= 0.5) IS DISTINCT FROM (earlier.chance >= 0.5) THEN 'pick_changed'
            WHEN abs(later.chance - earlier.chance) >= 0.05 THEN 'odds_moved'
        END AS change,
        if(later.run_ts IS NULL, earlier.game_date, later.game_date) AS game_date,
        if(later.run_ts IS NULL, earlier.home_team_id, later.home_team_id) AS home_team_id,
        if(later.run_ts IS NULL, earlier.away_team_id, later.away_team_id) AS away_team_id,
        earlier.game_date AS game_date_before, later.chance AS win_probability, earlier.chance AS win_probability_before
    FROM said AS later
    FULL JOIN (SELECT * REPLACE (run_no + 1 AS run_no) FROM said) AS earlier USING (model_name, league_id, run_no, game_id)
    JOIN (SELECT DISTINCT model_name, league_id, run_no, run_ts FROM said) AS runs USING (model_name, league_id, run_no)
)
SELECT * FROM compared WHERE change IS NOT NULL
