-- Every completed and upcoming game with its teams' earlier meetings.
-- uses: clean_schedule, upcoming_games
WITH games AS (
    SELECT game_id, game_date, home_team_id, away_team_id, false AS is_upcoming FROM clean_schedule
    UNION ALL
    SELECT game_id, game_date, home_team_id, away_team_id, true FROM upcoming_games
), met(id, day, team, opponent, won, scored, conceded) AS (
    SELECT game_id, game_date, home_team_id, away_team_id, home_win, home_score, away_score FROM clean_schedule
    UNION ALL
    SELECT game_id, game_date, away_team_id, home_team_id, 1 - home_win, away_score, home_score FROM clean_schedule
)
SELECT
    game_id, game_date, home_team_id, away_team_id, is_upcoming, count(id) AS meetings, max(day) AS last_meeting_date,
    coalesce(sum(won), 0)::DOUBLE AS h2h_wins,
    coalesce(avg(scored), 0) AS h2h_goals_scored, coalesce(avg(conceded), 0) AS h2h_goals_conceded
FROM games LEFT JOIN met
    ON team = home_team_id AND opponent = away_team_id AND (day < game_date OR day = game_date AND id < game_id)
    AND (NOT is_upcoming OR day <= DATE '2025-03-01')
GROUP BY ALL
