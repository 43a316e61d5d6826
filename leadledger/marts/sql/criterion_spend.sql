-- uses: control_totals
SELECT stat_date, cabinet_id, c.cabinet_name, campaign_id, c.campaign_name,
       max(campaign_type) AS campaign_type,
       ad_group_id,
       coalesce(max(ad_group_name), 'Группа не найдена в расходах') AS ad_group_name,
       criterion_id,
       coalesce(max(criterion), '---') AS criterion,
       coalesce(sum(d.impressions), 0)::BIGINT AS impressions,
       coalesce(sum(d.clicks), 0)::BIGINT AS clicks,
       coalesce(sum(d.cost), 0)::DECIMAL(20, 6) AS cost
FROM (SELECT * REPLACE (campaign_id::VARCHAR AS campaign_id) FROM ad_criterion_daily) d
JOIN control_totals c USING (stat_date, cabinet_id, campaign_id)
GROUP BY ALL
