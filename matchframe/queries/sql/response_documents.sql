-- The responses whose payload is one valid JSON object.
SELECT * EXCLUDE (payload), try_cast(payload AS JSON) AS document
FROM api_responses
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
