-- uses: attributed_leads, campaign_mart, criterion_mart, criterion_report
WITH objects AS (
    SELECT 'attributed_leads' AS object_name, lead_date AS stat_date FROM attributed_leads
    UNION ALL BY NAME
    SELECT 'campaign_mart' AS object_name, stat_date, clicks, cost, total_leads FROM campaign_mart
    UNION ALL BY NAME
    SELECT 'criterion_mart' AS object_name, stat_date, clicks, cost, total_leads FROM criterion_mart
    UNION ALL BY NAME
    SELECT 'ad_placement_daily' AS object_name, stat_date, coalesce(clicks, 0) AS clicks,
           coalesce(cost, 0) AS cost
    FROM ad_placement_daily
    UNION ALL BY NAME
    SELECT 'criterion_report' AS object_name, stat_date, clicks, cost, cost_with_vat, total_leads
    FROM criterion_report
)
SELECT object_name, date_trunc('month', stat_date)::DATE AS month_start, count(*) AS row_count,
       sum(clicks)::BIGINT AS clicks, sum(cost)::DECIMAL(30, 6) AS cost,
       sum(cost_with_vat)::DECIMAL(34, 8) AS cost_with_vat, sum(total_leads)::BIGINT AS total_leads
FROM objects
GROUP BY ALL
