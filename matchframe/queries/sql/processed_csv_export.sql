-- The size of each processed table.
-- uses: clean_schedule, boxscore_rates, team_rates, skater_stats, goalie_stats, preprocess_model_data
SELECT 'schedule' AS table_name, 13 AS column_count, count(*) AS row_count FROM clean_schedule
UNION ALL SELECT 'game_stats', 25, count(*) FROM boxscore_rates
UNION ALL SELECT 'team_stats', 15, count(*) FROM team_rates
UNION ALL SELECT 'skaters', 17, count(*) FROM skater_stats
UNION ALL SELECT 'goalies', 17, count(*) FROM goalie_stats
UNION ALL SELECT 'model_data', 66, count(*) FROM preprocess_model_data
