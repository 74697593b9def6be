-- The entries of each model's newest feature list.
SELECT model_name, feature_no::INT AS feature_no, feature
FROM (SELECT DISTINCT ON (model_name) * FROM feature_lists ORDER BY saved_at DESC, list_id DESC),
    unnest(features) WITH ORDINALITY AS listed(feature, feature_no)
