-- uses: campaign_mart
SELECT stat_date, cabinet_name,
       sum(COLUMNS(['impressions', 'clicks']))::BIGINT,
       sum(cost)::DECIMAL(30, 6) AS cost_without_vat,
       sum(total_leads)::BIGINT AS total_leads,
       sum(lead)::BIGINT AS target_leads
FROM campaign_mart
WHERE stat_date >= '2026-07-07'
GROUP BY 1, 2
