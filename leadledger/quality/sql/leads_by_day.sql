-- uses: attributed_leads
SELECT lead_date, cabinet_name, count(*) AS total_leads, sum(is_target)::BIGINT AS target_leads
FROM attributed_leads
WHERE lead_date >= '2026-07-01'
GROUP BY ALL
