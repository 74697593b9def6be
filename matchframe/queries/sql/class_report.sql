-- Precision, recall and F1 per class, with their means.
-- uses: scored_forecasts
WITH classes AS (
    SELECT
        model_name, outcome::VARCHAR AS class_name,
        coalesce(avg((label = outcome)::INT) FILTER (prediction = outcome), 0) AS "precision",
        coalesce(avg((prediction = outcome)::INT) FILTER (label = outcome), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (label = outcome) AS support
    FROM (SELECT *, unnest([0, 1]) AS outcome FROM scored_forecasts)
    GROUP BY model_name, outcome
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT
    model_name, 'weighted avg',
    weighted_avg("precision", support), weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
