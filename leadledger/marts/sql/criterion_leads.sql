-- uses: live_leads, lead_routes
SELECT stat_date, r.cabinet_id,
       max(cabinet_name) AS cabinet_name,
       r.campaign_id,
       max(coalesce(campaign_name, 'Yandex / без распознанной кампании')) AS campaign_name,
       ad_group_id, criterion_id, route,
       count(*) AS total_leads,
       sum(is_target)::BIGINT AS target_leads,
       count(*) FILTER (is_closed) AS deals,
       sum(if(is_closed, deal_sum, 0))::DECIMAL(20, 6) AS revenue
FROM lead_routes r JOIN live_leads USING (buy_id)
GROUP BY ALL
