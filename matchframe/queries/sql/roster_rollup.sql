-- Roster strength per team and season.
-- uses: skater_stats, goalie_stats
SELECT
    team_id, season,
    count(*) FILTER (NOT in_goal) AS skaters,
    count(*) FILTER (in_goal) AS goalies,
    sum(if(in_goal, 0, goals))::BIGINT AS roster_goals,
    sum(if(in_goal, 0, assists))::BIGINT AS roster_assists,
    sum(if(in_goal, 0, points))::BIGINT AS roster_points,
    sum(save_pct * games) FILTER (in_goal AND games > 0) / sum(games) FILTER (in_goal AND games > 0) AS save_pct
FROM (SELECT *, false AS in_goal FROM skater_stats UNION ALL BY NAME SELECT *, true AS in_goal FROM goalie_stats)
GROUP BY team_id, season
