-- Scheduled games as differences between the teams, with both rosters.
-- uses: upcoming_games, team_rates, roster_rollup
WITH games AS (
    SELECT * REPLACE ((SELECT season FROM team_stats ORDER BY season = '20242025' DESC, season DESC LIMIT 1) AS season)
    FROM upcoming_games
    WHERE status = 'Preview' AND days_ahead < 7
)
SELECT
    game_id, game_date, home_team_id, away_team_id, games.season,
    coalesce(home.win_pct - away.win_pct, 0) AS rel_win_pct,
    coalesce(home.goals_per_game - away.goals_per_game, 0) AS rel_goals_per_game,
    coalesce(home.goals_against_per_game - away.goals_against_per_game, 0) AS rel_goals_against_per_game,
    coalesce(home.powerplay_pct - away.powerplay_pct, 0) AS rel_powerplay_pct,
    coalesce(home.penalty_kill_pct - away.penalty_kill_pct, 0) AS rel_penalty_kill_pct,
    coalesce(home.shots_per_game - away.shots_per_game, 0) AS rel_shots_per_game,
    coalesce(home.shots_allowed - away.shots_allowed, 0) AS rel_shots_allowed,
    coalesce(home_roster.skaters, 0) AS home_skaters,
    coalesce(home_roster.goalies, 0) AS home_goalies,
    coalesce(home_roster.roster_goals, 0) AS home_roster_goals,
    coalesce(home_roster.roster_assists, 0) AS home_roster_assists,
    coalesce(home_roster.roster_points, 0) AS home_roster_points,
    coalesce(home_roster.save_pct, 0) AS home_save_pct,
    coalesce(away_roster.skaters, 0) AS away_skaters,
    coalesce(away_roster.goalies, 0) AS away_goalies,
    coalesce(away_roster.roster_goals, 0) AS away_roster_goals,
    coalesce(away_roster.roster_assists, 0) AS away_roster_assists,
    coalesce(away_roster.roster_points, 0) AS away_roster_points,
    coalesce(away_roster.save_pct, 0) AS away_save_pct
FROM games
LEFT JOIN team_rates AS home ON home.team_id = home_team_id AND home.season = games.season
LEFT JOIN team_rates AS away ON away.team_id = away_team_id AND away.season = games.season
LEFT JOIN roster_rollup AS home_roster ON home_roster.team_id = home_team_id AND home_roster.season = games.season
LEFT JOIN roster_rollup AS away_roster ON away_roster.team_id = away_team_id AND away_roster.season = games.season
