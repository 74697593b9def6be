-- Per field of the payloads and day of fetch: how its values could be read, and whether that has changed.
-- uses: response_documents, declared_fields
WITH RECURSIVE nodes(response_id, fetched_on, endpoint, path, expected, value) AS (
    SELECT response_id, fetched_at::DATE, endpoint, endpoint, 'object', document
    FROM response_documents
    WHERE endpoint IN (SELECT parent FROM declared_fields)
    UNION ALL
    SELECT
        response_id, fetched_on, endpoint,
        path || CASE expected WHEN 'list' THEN '[]' ELSE '.' || name END,
        CASE expected WHEN 'list' THEN 'object' ELSE kinds[list_position(names, name)] END,
        content
    FROM (
        SELECT
            response_id, fetched_on, endpoint, path, expected, names, kinds,
            unnest(list_concat(keys, [wanted FOR wanted IN names IF NOT list_contains(keys, wanted)])) AS name,
            unnest(contents) AS content
        FROM (
            SELECT
                *, json_keys(value) AS keys,
                CASE expected WHEN 'list' THEN json_extract(value, '$[*]') ELSE json_extract(value, '$.*') END AS contents
            FROM nodes LEFT JOIN declared_fields ON parent = path
            WHERE json_type(value) = CASE expected WHEN 'object' THEN 'OBJECT' WHEN 'list' THEN 'ARRAY' END
        )
    )
), typed AS (
    SELECT *, json_type(value) AS kind, value ->> '$' AS text, try_cast(value ->> '$' AS DOUBLE) AS number FROM nodes
), judged AS (
    SELECT *, CASE
        WHEN expected IS NULL THEN NULL
        WHEN value IS NULL OR kind = 'NULL' THEN 'missing'
        WHEN CASE expected
            WHEN 'object' THEN kind = 'OBJECT'
            WHEN 'list' THEN kind = 'ARRAY'
            WHEN 'id' THEN kind LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN 'measure' THEN kind <> 'VARCHAR' AND abs(number) < 2 ** 63
            WHEN 'day' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
            WHEN 'year' THEN number % 1 = 0 AND try_cast(text AS INT) IS NOT NULL
            ELSE kind = 'VARCHAR'
        END THEN 'read'
        WHEN expected = 'text' OR expected = 'measure' AND abs(number) < 1e9 THEN 'coerced'
        ELSE 'unreadable'
    END AS outcome
    FROM typed
), counts AS (
    SELECT
        endpoint, path, expected, fetched_on, count(*) AS n_values,
        count(*) FILTER (outcome = 'read') AS n_read,
        count(*) FILTER (outcome = 'coerced') AS n_coerced,
        count(*) FILTER (outcome = 'missing') AS n_missing,
        count(*) FILTER (outcome = 'unreadable') AS n_unreadable,
        min(response_id) FILTER (outcome IS NULL OR outcome IN ('missing', 'unreadable')) AS example_response_id
    FROM judged
    GROUP BY ALL
), shares AS (
    SELECT
        *,
        CASE WHEN expected IS NOT NULL THEN (n_missing + n_unreadable) / n_values END AS lost_share,
        CASE WHEN expected IS NOT NULL
            THEN sum(n_missing + n_unreadable) OVER earlier / sum(n_values) OVER earlier END AS lost_share_before,
        sum(n_values) OVER earlier AS values_before,
        min(fetched_on) OVER (PARTITION BY endpoint) AS first_day
    FROM counts
    WINDOW earlier AS (
        PARTITION BY endpoint, path, expected ORDER BY fetched_on ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT * EXCLUDE (values_before, first_day), CASE
    WHEN n_values >= 30 AND values_before >= 30 AND lost_share - lost_share_before >= 0.2 THEN 'degraded'
    WHEN expected IS NULL AND values_before IS NULL AND fetched_on > first_day THEN 'new_field'
END AS alert
FROM shares
