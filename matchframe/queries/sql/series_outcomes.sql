-- The odds of every pair that is quoted or could meet in a bracket, by playing out all scores game by game.
-- uses: conference_seeds
WITH RECURSIVE quotes AS (
    SELECT DISTINCT ON (season, home_team_id, away_team_id)
        season, home_team_id, away_team_id,
        if(isfinite(win_probability) AND win_probability BETWEEN 0 AND 1, win_probability, NULL) AS chance
    FROM matchup_odds
    ORDER BY fetched_at DESC
), entrants AS (
    SELECT league_id, season, team_id FROM conference_seeds
    UNION SELECT league_id, season, unnest([home_team_id, away_team_id, winner_id]) FROM playoff_brackets
), pairs AS (
    SELECT season, home_team_id, away_team_id FROM quotes
    UNION SELECT season, one.team_id, other.team_id FROM entrants AS one JOIN entrants AS other USING (league_id, season)
), scores AS (
    SELECT
        pairs.*,
        least(coalesce(at_home.chance, 0.5) + 0.05, 0.95) AS p_hosting,
        1 - greatest(coalesce(on_road.chance, 0.5) - 0.05, 0.05) AS p_visiting,
        0::BIGINT AS home_wins, 0::BIGINT AS away_wins, 1::DOUBLE AS chance
    FROM pairs
    LEFT JOIN quotes AS at_home USING (season, home_team_id, away_team_id)
    LEFT JOIN quotes AS on_road ON on_road.season = pairs.season
        AND on_road.home_team_id = pairs.away_team_id AND on_road.away_team_id = pairs.home_team_id
    UNION ALL
    SELECT
        season, home_team_id, away_team_id, p_hosting, p_visiting, home_wins + won, away_wins + 1 - won,
        sum(chance * if(won = 1, p, 1 - p))
    FROM (
        SELECT *, unnest([0, 1]) AS won, if(home_wins + away_wins + 1 IN (1, 2, 5, 7), p_hosting, p_visiting) AS p
        FROM scores
        WHERE home_wins < 4 AND away_wins < 4
    )
    GROUP BY ALL
), endings AS (
    SELECT
        *,
        sum(chance) FILTER (home_wins = 4) OVER pair AS home_win_probability,
        sum(chance) FILTER (away_wins = 4) OVER pair AS away_win_probability,
        sum(chance * (home_wins + away_wins)) OVER pair AS avg_series_length
    FROM scores
    WHERE 4 IN (home_wins, away_wins)
    WINDOW pair AS (PARTITION BY season, home_team_id, away_team_id)
)
SELECT DISTINCT ON (season, home_team_id, away_team_id)
    season, home_team_id, away_team_id, home_win_probability, away_win_probability, avg_series_length,
    if(home_wins = 4, home_team_id, away_team_id) AS winner_id, home_wins, away_wins
FROM endings
WHERE (home_wins = 4) = (round(home_win_probability, 12) > 0.5)
ORDER BY round(chance, 12) DESC, home_wins + away_wins
