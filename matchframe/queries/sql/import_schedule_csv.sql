-- The records of the archived files, bound by header name.
WITH lines AS (
    SELECT file_id, league_id, line_no::INT AS line_no, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM schedule_files, unnest(regexp_split_to_array(csv_text, '\r?\n')) WITH ORDINALITY AS listed(line, line_no)
    WHERE line <> '' OR line_no = 1
), bound AS (
    SELECT
        record.* EXCLUDE (fields),
        len(record.fields) = len(header.fields) AS fits,
        record.fields[list_position(header.fields, 'game_id')] AS id,
        record.fields[list_position(header.fields, 'date')] AS day,
        record.fields[list_position(header.fields, 'home_team_id')] AS home_id,
        record.fields[list_position(header.fields, 'away_team_id')] AS away_id,
        record.fields[list_position(header.fields, 'home_score')] AS home,
        record.fields[list_position(header.fields, 'away_score')] AS away,
        record.fields[list_position(header.fields, 'status')] AS status,
        record.fields[list_position(header.fields, 'venue')] AS venue,
        record.fields[list_position(header.fields, 'season')] AS season
    FROM lines AS record JOIN lines AS header ON header.file_id = record.file_id AND header.line_no = 1
    WHERE record.line_no > 1
), typed AS (
    SELECT
        file_id, line_no,
        CASE WHEN try_cast(id AS DOUBLE) % 1 = 0 THEN try_cast(id AS BIGINT) END AS game_id,
        CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_cast(day AS DATE) END AS game_date,
        CASE WHEN try_cast(home_id AS DOUBLE) % 1 = 0 THEN try_cast(home_id AS BIGINT) END AS home_team_id,
        CASE WHEN try_cast(away_id AS DOUBLE) % 1 = 0 THEN try_cast(away_id AS BIGINT) END AS away_team_id,
        CASE WHEN abs(try_cast(home AS DOUBLE)) < 1e9 THEN trunc(home::DOUBLE)::BIGINT ELSE 0 END AS home_score,
        CASE WHEN abs(try_cast(away AS DOUBLE)) < 1e9 THEN trunc(away::DOUBLE)::BIGINT ELSE 0 END AS away_score,
        status, venue, season
    FROM bound
    WHERE fits
), accepted AS (
    SELECT * FROM typed WHERE COLUMNS(['game_id', 'game_date', 'home_team_id', 'away_team_id']) IS NOT NULL
)
SELECT
    file_id, line_no, league_id, accepted.* EXCLUDE (file_id, line_no),
    CASE WHEN NOT fits THEN 'field_count' WHEN game_id IS NULL THEN 'bad_key' END AS reject_reason
FROM bound LEFT JOIN accepted USING (file_id, line_no)
