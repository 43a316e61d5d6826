-- uses: campaign_mart
SELECT stat_date, cabinet_id, coalesce(campaign_id, '0') AS campaign_id,
       max(cabinet_name) AS cabinet_name,
       max(coalesce(campaign_name, 'Yandex / без распознанной кампании')) AS campaign_name,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(cost)::DECIMAL(30, 6) AS cost,
       sum(total_leads)::BIGINT AS total_leads, sum(lead)::BIGINT AS target_leads
FROM campaign_mart
GROUP BY 1, 2, 3
