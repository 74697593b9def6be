-- The five win metrics per model, league and season.
-- uses: scored_forecasts
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scored_forecasts
    WINDOW by_score AS (PARTITION BY model_name, league_id, season ORDER BY win_probability)
), measured AS (
    SELECT
        model_name, league_id, season,
        count(*) AS games,
        avg((label = prediction)::INT) AS accuracy,
        coalesce(avg(label) FILTER (prediction = 1), 0) AS "precision",
        coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
        coalesce(2 * sum(label * prediction) / nullif(sum(label + prediction), 0), 0) AS f1,
        (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
    FROM ranked
    GROUP BY ALL
)
SELECT model_name, league_id, season, metric, games, score
FROM measured UNPIVOT INCLUDE NULLS (score FOR metric IN (accuracy, "precision", recall, f1, roc_auc))
