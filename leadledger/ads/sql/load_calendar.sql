WITH days AS (
    SELECT cabinet_id,
           unnest(generate_series(DATE '2026-01-01', DATE '2026-07-14', INTERVAL 1 DAY))::DATE AS report_date
    FROM (SELECT cabinet_id FROM cabinets UNION SELECT cabinet_id FROM ad_reports)
    WHERE cabinet_id IS NOT NULL
), needed AS (
    SELECT *, unnest(['campaign', 'placement', 'criterion']) AS report_kind FROM days
)
SELECT cabinet_id, report_date, report_kind,
       report_date >= DATE '2026-07-01' AS in_month_load,
       count(DISTINCT file_id) AS files,
       max(fetched_at) AS last_fetched_at
FROM needed LEFT JOIN ad_reports USING (cabinet_id, report_date, report_kind)
GROUP BY ALL
