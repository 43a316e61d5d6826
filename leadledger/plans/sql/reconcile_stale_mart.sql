-- uses: nightly_campaign_mart, criterion_rows
WITH signed AS (
    SELECT *, lead AS target_leads, 1 AS side FROM nightly_campaign_mart
    UNION ALL BY NAME
    SELECT *, -1 AS side FROM criterion_rows
)
SELECT stat_date, cabinet_id, coalesce(campaign_id, '0') AS campaign_id,
       sum(side * impressions)::BIGINT AS diff_impressions,
       sum(side * clicks)::BIGINT AS diff_clicks,
       round(sum(side * cost), 4)::DECIMAL(28, 4) AS diff_cost,
       sum(side * total_leads)::BIGINT AS diff_total_leads,
       sum(side * target_leads)::BIGINT AS diff_target_leads
FROM signed
GROUP BY 1, 2, 3
HAVING (diff_impressions, diff_clicks, diff_total_leads, diff_target_leads) <> (0, 0, 0, 0)
    OR round(sum(if(side = 1, cost, 0)), 4) <> round(sum(if(side = -1, cost, 0)), 4)
