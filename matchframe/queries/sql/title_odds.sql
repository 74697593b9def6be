-- Each playoff team's chance of winning every round.
-- uses: conference_seeds, series_outcomes
WITH RECURSIVE seeds AS (
    SELECT *, least(seed, 9 - seed) AS opener
    FROM conference_seeds
    QUALIFY count(*) OVER (PARTITION BY league_id, season) = 16
), meetings AS (
    SELECT
        season, own.team_id, other.team_id AS opponent_id,
        CASE
            WHEN own.conference_code <> other.conference_code THEN 4
            WHEN own.opener = other.opener THEN 1
            WHEN own.opener + other.opener = 5 THEN 2
            ELSE 3
        END AS round_no,
        if(round_no = 1, own.seed < other.seed, (own.pts, own.team_id) > (other.pts, other.team_id)) AS is_home,
        if(is_home, own.team_id, other.team_id) AS home_team_id,
        if(is_home, other.team_id, own.team_id) AS away_team_id
    FROM seeds AS own JOIN seeds AS other USING (league_id, season)
    WHERE own.team_id <> other.team_id
), alive AS (
    SELECT season, team_id, 0 AS round_no, 1::DOUBLE AS chance FROM seeds
    UNION ALL
    SELECT
        own.season, own.team_id, meetings.round_no,
        sum(own.chance * other.chance * if(is_home, home_win_probability, away_win_probability))
    FROM meetings
    JOIN series_outcomes USING (season, home_team_id, away_team_id)
    JOIN alive AS own ON own.season = meetings.season AND own.team_id = meetings.team_id
    JOIN alive AS other ON other.season = meetings.season AND other.team_id = opponent_id
    WHERE meetings.round_no = own.round_no + 1
    GROUP BY ALL
)
SELECT
    league_id, season, team_id, conference_code, seed,
    max(chance) FILTER (round_no = 1) AS win_round_1,
    max(chance) FILTER (round_no = 2) AS win_round_2,
    max(chance) FILTER (round_no = 3) AS win_conference,
    max(chance) FILTER (round_no = 4) AS win_title
FROM seeds JOIN alive USING (season, team_id)
GROUP BY ALL
