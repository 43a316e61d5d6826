-- The rows that the load writes into the three facts.
-- uses: fact_versions, load_days
SELECT *, TIMESTAMP '2026-07-15' AS created_at, TIMESTAMP '2026-07-15' AS updated_at
FROM fact_versions
WHERE place = 1 AND stat_date IN (FROM load_days)
