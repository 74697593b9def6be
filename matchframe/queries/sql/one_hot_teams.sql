-- Each team's conference and division as indicators.
WITH cells AS (
    SELECT team_id, 'conference' AS name, conference AS own FROM teams
    UNION ALL SELECT team_id, 'division', division FROM teams
), vocabulary AS (
    SELECT DISTINCT name, own AS category FROM cells QUALIFY own > min(own) OVER (PARTITION BY name)
)
SELECT team_id, name || '_' || category AS indicator, own IS NOT DISTINCT FROM category AS is_set
FROM cells JOIN vocabulary USING (name)
