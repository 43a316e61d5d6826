-- The touch rows that the sync writes.
-- uses: crm_touches_extract
SELECT * REPLACE (TIMESTAMP '2026-07-15' AS updated_at)
FROM (
    SELECT DISTINCT ON (id) *
    FROM crm_touches_extract
    WHERE id IS NOT NULL
    ORDER BY date_added DESC NULLS LAST, updated_at DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
)
