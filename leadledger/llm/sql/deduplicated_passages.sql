-- What is left of each document without the 50-word windows that a smaller id also has.
-- uses: numbered_words
WITH windows AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
           ) AS wording
    FROM numbered_words
    QUALIFY place + 49 <= n_words
), later AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY wording)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, true AS is_removed FROM later
)
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), ''))
           AS kept_sha256
FROM documents LEFT JOIN numbered_words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
