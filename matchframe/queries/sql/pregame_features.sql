-- Every completed game with what was known about both teams before it.
-- uses: clean_schedule, team_boxscore_log
WITH known AS (
    SELECT
        game_id, team_id,
        count(*) OVER earlier AS games_played,
        count(*) FILTER (win = 1) OVER earlier AS wins,
        count(*) FILTER (win = 0) OVER earlier AS losses,
        count(*) FILTER (win = 0.5) OVER earlier AS ot_losses,
        2 * wins + ot_losses AS pts,
        avg(team_score) OVER earlier AS goals_per_game,
        avg(opponent_score) OVER earlier AS goals_against_per_game,
        sum(pp_for) OVER earlier AS chances_for,
        sum(pp_against) OVER earlier AS chances_against,
        sum(pp_goals_for) OVER earlier * if(chances_for > 0, 100 / chances_for, 0) AS powerplay_pct,
        100 - sum(pp_goals_against) OVER earlier * if(chances_against > 0, 100 / chances_against, 0) AS penalty_kill_pct,
        avg(shots_for) OVER earlier AS shots_per_game,
        avg(shots_against) OVER earlier AS shots_allowed,
        wins / nullif(games_played, 0) AS win_pct,
        pts / nullif(2 * games_played, 0) AS points_pct,
        sum(win) OVER recent AS last_n_wins,
        avg(team_score) OVER recent AS last_n_goals_scored,
        avg(opponent_score) OVER recent AS last_n_goals_conceded
    FROM team_boxscore_log
    WINDOW
        earlier AS (PARTITION BY team_id, season ORDER BY game_date, game_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        recent AS (PARTITION BY team_id ORDER BY game_date, game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
), filled AS (
    SELECT coalesce(COLUMNS(*), 0) FROM known
)
SELECT
    game.game_id, game_date, home_team_id, away_team_id, season, home_score, away_score, home_win,
    home.games_played AS home_games_played, home.wins AS home_wins, home.losses AS home_losses,
    home.ot_losses AS home_ot_losses, home.pts AS home_pts, home.goals_per_game AS home_goals_per_game,
    home.goals_against_per_game AS home_goals_against_per_game, home.powerplay_pct AS home_powerplay_pct,
    home.penalty_kill_pct AS home_penalty_kill_pct, home.shots_per_game AS home_shots_per_game,
    home.shots_allowed AS home_shots_allowed, home.win_pct AS home_win_pct, home.points_pct AS home_points_pct,
    away.games_played AS away_games_played, away.wins AS away_wins, away.losses AS away_losses,
    away.ot_losses AS away_ot_losses, away.pts AS away_pts, away.goals_per_game AS away_goals_per_game,
    away.goals_against_per_game AS away_goals_against_per_game, away.powerplay_pct AS away_powerplay_pct,
    away.penalty_kill_pct AS away_penalty_kill_pct, away.shots_per_game AS away_shots_per_game,
    away.shots_allowed AS away_shots_allowed, away.win_pct AS away_win_pct, away.points_pct AS away_points_pct,
    home.last_n_wins AS home_last_n_wins, home.last_n_goals_scored AS home_last_n_goals_scored,
    home.last_n_goals_conceded AS home_last_n_goals_conceded, away.last_n_wins AS away_last_n_wins,
    away.last_n_goals_scored AS away_last_n_goals_scored,
    away.last_n_goals_conceded AS away_last_n_goals_conceded
FROM clean_schedule AS game
JOIN filled AS home ON home.game_id = game.game_id AND home.team_id = home_team_id
JOIN filled AS away ON away.game_id = game.game_id AND away.team_id = away_team_id
