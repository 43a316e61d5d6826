-- uses: campaign_mart
SELECT stat_date, cabinet_id, campaign_id,
       (sum(cost * 1.22) OVER week)::DECIMAL(34, 8) AS cost_with_vat_7d,
       (sum(clicks) OVER week)::BIGINT AS clicks_7d,
       (sum(total_leads) OVER week)::BIGINT AS leads_7d,
       cost_with_vat_7d / nullif(leads_7d, 0) AS cpl_7d,
       (sum(cost * 1.22) OVER month_so_far)::DECIMAL(34, 8) AS cost_with_vat_mtd
FROM campaign_mart
WINDOW week AS (PARTITION BY cabinet_id, campaign_id ORDER BY stat_date RANGE INTERVAL 6 DAY PRECEDING),
       month_so_far AS (PARTITION BY cabinet_id, campaign_id, last_day(stat_date) ORDER BY stat_date)
