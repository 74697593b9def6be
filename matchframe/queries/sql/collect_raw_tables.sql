-- The number of current rows per raw table and league.
-- uses: incremental_collection
SELECT table_name, league_id, count(*) AS row_count FROM incremental_collection GROUP BY ALL
