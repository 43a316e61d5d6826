-- uses: criterion_rows
SELECT row_type, count(*) AS row_count, sum(cost)::DECIMAL(30, 6) AS cost,
       sum(COLUMNS(['total_leads', 'target_leads']))::BIGINT
FROM criterion_rows
WHERE stat_date >= '2026-06-14'
GROUP BY 1
