"""DuckDB SQL reference implementations of the exact corpus queries, used to verify results in tests."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents),
numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER in_order, lead(word, 2) OVER in_order, lead(word, 3) OVER in_order,
                     lead(word, 4) OVER in_order) AS shingle
    FROM numbered
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 5, 0)),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
meetings AS (
    SELECT ours.doc_id, theirs.doc_id AS other, count(*) AS shared
    FROM shingles ours JOIN shingles theirs USING (shingle)
    GROUP BY ALL),
links AS MATERIALIZED (
    SELECT meetings.doc_id, other
    FROM meetings JOIN sizes ours ON ours.doc_id = meetings.doc_id JOIN sizes theirs ON theirs.doc_id = other
    WHERE 100 * shared >= 75 * (ours.n_shingles + theirs.n_shingles - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

QUALITY_VERDICTS_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
    FROM numbered
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeated)
    GROUP BY doc_id),
counted AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(regexp_extract_all(body, '[^\pL\pM\x20\x09-\x0D]')) AS n_non_letters
    FROM worded LEFT JOIN covered USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT (base_failed OR 2 * n_dup_lines > n_lines OR 10 * n_symbols > n_words OR 2 * n_capitals > word_chars
            OR 5 * n_non_letters > 2 * word_chars OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words) AS kept
FROM counted
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents),
occurrences AS MATERIALIZED (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_uses FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
sources AS (SELECT DISTINCT lang, source FROM docs),
counted AS (SELECT lang, source, term, count(*) AS uses FROM occurrences GROUP BY ALL),
shares AS MATERIALIZED (
    SELECT lang, source, term, uses,
           1 + 1000000000::HUGEINT * (coalesce(uses, 0) + 2) // sum(coalesce(uses, 0) + 2) OVER own AS p,
           1 + 1000000000::HUGEINT * (lang_uses + 2) // sum(lang_uses + 2) OVER own AS q
    FROM sources JOIN kept USING (lang) LEFT JOIN counted USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)),
sums AS (
    SELECT lang, ours.source, theirs.source AS item,
           sum((ours.p - theirs.p) * (ours.p - theirs.p) // (ours.p + theirs.p)) AS value
    FROM shares ours JOIN shares theirs USING (lang, term)
    GROUP BY ALL),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN sources others(lang, item) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE uses > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 10
"""
