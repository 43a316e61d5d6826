-- uses: both_marts
SELECT stat_date, coalesce(cabinet_name, '__NULL__') AS cabinet_key,
       sum(side * impressions)::BIGINT AS diff_impressions,
       sum(side * clicks)::BIGINT AS diff_clicks,
       round(sum(side * cost), 4)::DECIMAL(28, 4) AS diff_cost,
       sum(side * total_leads)::BIGINT AS diff_total_leads,
       sum(side * target_leads)::BIGINT AS diff_target_leads
FROM both_marts
GROUP BY 1, 2
HAVING (diff_impressions, diff_clicks, diff_total_leads, diff_target_leads) <> (0, 0, 0, 0)
    OR round(sum(if(side = 1, cost, 0)), 4) <> round(sum(if(side = 1, 0, cost)), 4)
