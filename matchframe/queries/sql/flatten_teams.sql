-- One row per listed team.
-- uses: response_documents
SELECT
    response_id, entry_no::INT AS entry_no, league_id, fetched_at,
    CASE WHEN json_type(team, '$.id') LIKE '%BIGINT' THEN try_cast(team ->> 'id' AS BIGINT) END AS team_id,
    team ->> 'name' AS team_name,
    team ->> 'abbreviation' AS team_abbrev,
    team ->> '$.conference.name' AS conference,
    team ->> '$.division.name' AS division,
    CASE WHEN try_cast(team ->> 'firstYearOfPlay' AS DOUBLE) % 1 = 0
        THEN try_cast(team ->> 'firstYearOfPlay' AS INT) END AS first_year
FROM response_documents, unnest(json_extract(document, '$.teams[*]')) WITH ORDINALITY AS listed(team, entry_no)
WHERE endpoint = 'teams'
