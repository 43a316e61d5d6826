-- uses: load_campaign_facts, load_placement_facts, load_criterion_facts, campaign_dictionary
SELECT table_name, cabinet_id, stat_date,
       count(*) AS row_count,
       count(*) FILTER (updated_at = '2026-07-15') AS loaded_rows,
       sum(coalesce(impressions, nothing))::BIGINT AS impressions,
       sum(coalesce(clicks, nothing))::BIGINT AS clicks,
       sum(coalesce(cost, nothing))::DECIMAL(30, 6) AS cost
FROM (
    SELECT 'ad_campaign_daily' AS table_name, 0 AS nothing, * FROM load_campaign_facts
    UNION ALL BY NAME SELECT 'ad_placement_daily' AS table_name, 0 AS nothing, * FROM load_placement_facts
    UNION ALL BY NAME SELECT 'ad_criterion_daily' AS table_name, 0 AS nothing, * FROM load_criterion_facts
    UNION ALL BY NAME SELECT 'campaigns' AS table_name, * FROM campaign_dictionary
)
GROUP BY ALL
