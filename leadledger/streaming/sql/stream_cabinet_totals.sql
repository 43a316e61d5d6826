-- uses: campaign_mart
SELECT *, cost_with_vat / nullif(total_leads, 0) AS cpl
FROM (
    SELECT stat_date, cabinet_id,
           sum(clicks)::BIGINT AS clicks,
           sum(cost * 1.22)::DECIMAL(34, 8) AS cost_with_vat,
           sum(total_leads)::BIGINT AS total_leads,
           sum(lead)::BIGINT AS target_leads
    FROM campaign_mart
    GROUP BY ALL
)
