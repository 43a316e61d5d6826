-- The lead rows that the sync writes.
-- uses: crm_leads_extract
SELECT *, TIMESTAMP '2026-07-15' AS updated_at
FROM (
    SELECT DISTINCT ON (estate_buy_id) *
    FROM crm_leads_extract
    WHERE estate_buy_id IS NOT NULL
    ORDER BY date_modified DESC NULLS LAST, created_at DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
)
