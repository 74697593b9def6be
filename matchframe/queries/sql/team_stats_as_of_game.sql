-- Both teams' official figures as last fetched before game day.
-- uses: clean_schedule
WITH figures AS (
    SELECT DISTINCT
        team_id, season, fetched_at AS stats_at, coalesce(games_played, 0) AS games_played, coalesce(pts, 0) AS pts,
        if(games_played > 0, coalesce(wins, 0) / games_played, 0) AS win_pct
    FROM team_stats
), games AS (
    SELECT *, game_date::TIMESTAMP AT TIME ZONE 'UTC' AS midnight FROM clean_schedule
)
SELECT
    game_id, game_date, home_team_id, away_team_id, games.season,
    home.stats_at AS home_stats_at, home.games_played AS home_games_played, home.pts AS home_pts,
    home.win_pct AS home_win_pct, away.stats_at AS away_stats_at, away.games_played AS away_games_played,
    away.pts AS away_pts, away.win_pct AS away_win_pct
FROM games
ASOF LEFT JOIN figures AS home
    ON home.team_id = home_team_id AND home.season = games.season AND midnight > home.stats_at
ASOF LEFT JOIN figures AS away
    ON away.team_id = away_team_id AND away.season = games.season AND midnight > away.stats_at
