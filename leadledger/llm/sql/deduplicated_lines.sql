-- Each document without the later occurrences of any three consecutive lines that have words.
WITH lines AS (
    SELECT doc_id, generate_subscripts(string_split(text, chr(10)), 1) AS place,
           unnest(string_split(text, chr(10))) AS line
    FROM documents
), filled AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines
    WHERE content <> ''
), windows AS (
    SELECT doc_id, place, lead(place, 2) OVER in_text AS last_place,
           [content, lead(content) OVER in_text, lead(content, 2) OVER in_text] AS wording
    FROM filled
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT * FROM windows
    WHERE last_place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY wording ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(place, last_place)) AS place, true AS is_removed
    FROM later
)
SELECT doc_id, count(line) AS n_lines, count(is_removed) AS n_removed,
       CASE WHEN count(line) > 0 THEN
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_removed IS NULL), '')
       END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
