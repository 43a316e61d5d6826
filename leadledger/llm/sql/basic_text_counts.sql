-- The counts that the quality verdicts report, and the base test on them.
-- uses: document_words, numbered_words
WITH triples AS (
    SELECT doc_id, place, [word, lead(word) OVER in_text, lead(word, 2) OVER in_text] AS wording
    FROM numbered_words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place + 2 <= n_words
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (
        SELECT doc_id, unnest(range(place, place + 3)) AS covered
        FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1)
    )
    GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
