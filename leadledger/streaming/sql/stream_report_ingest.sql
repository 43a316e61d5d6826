-- uses: fact_versions
SELECT report_kind, cabinet_id, stat_date, fetched_at,
       count(*) AS row_count,
       sum(COLUMNS(['impressions', 'clicks']))::BIGINT,
       sum(cost)::DECIMAL(30, 6) AS cost
FROM fact_versions
WHERE place = 1
GROUP BY 1, 2, 3, 4
