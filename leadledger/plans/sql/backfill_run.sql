-- uses: campaign_mart, backfilled_campaign_mart
SELECT stat_date, cabinet_id,
       sum(cost * was)::DECIMAL(30, 6) AS cost_before,
       sum(cost * (1 - was))::DECIMAL(30, 6) AS cost_after,
       sum(total_leads * was)::BIGINT AS leads_before,
       sum(total_leads * (1 - was))::BIGINT AS leads_after,
       sum(lead * was)::BIGINT AS target_leads_before,
       sum(lead * (1 - was))::BIGINT AS target_leads_after
FROM (SELECT *, 1 AS was FROM campaign_mart UNION ALL SELECT *, 0 FROM backfilled_campaign_mart)
GROUP BY ALL
