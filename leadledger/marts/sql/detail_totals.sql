SELECT stat_date, cabinet_id, campaign_id::VARCHAR AS campaign_id,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(cost), 0)::DECIMAL(30, 6) AS cost
FROM ad_criterion_daily
GROUP BY ALL
