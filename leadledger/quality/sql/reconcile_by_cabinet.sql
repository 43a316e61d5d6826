-- uses: both_marts
SELECT coalesce(m.cabinet_name, 'Без ЖК') AS cabinet_name,
       sum(if(side = 1, impressions, 0))::BIGINT AS daily_impressions,
       sum(if(side = 1, 0, impressions))::BIGINT AS criterion_impressions,
       sum(side * impressions)::BIGINT AS diff_impressions,
       sum(if(side = 1, clicks, 0))::BIGINT AS daily_clicks,
       sum(if(side = 1, 0, clicks))::BIGINT AS criterion_clicks,
       sum(side * clicks)::BIGINT AS diff_clicks,
       round(sum(if(side = 1, cost, 0)), 4)::DECIMAL(28, 4) AS daily_cost,
       round(sum(if(side = 1, 0, cost)), 4)::DECIMAL(28, 4) AS criterion_cost,
       round(sum(side * cost), 4)::DECIMAL(28, 4) AS diff_cost,
       sum(if(side = 1, total_leads, 0))::BIGINT AS daily_total_leads,
       sum(if(side = 1, 0, total_leads))::BIGINT AS criterion_total_leads,
       sum(side * total_leads)::BIGINT AS diff_total_leads,
       sum(if(side = 1, target_leads, 0))::BIGINT AS daily_target_leads,
       sum(if(side = 1, 0, target_leads))::BIGINT AS criterion_target_leads,
       sum(side * target_leads)::BIGINT AS diff_target_leads
FROM both_marts m
GROUP BY m.cabinet_name
HAVING (diff_impressions, diff_clicks, diff_total_leads, diff_target_leads) <> (0, 0, 0, 0)
    OR daily_cost <> criterion_cost
