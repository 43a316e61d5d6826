SELECT stat_date, cabinet_id, campaign_id, campaign_name,
       coalesce((SELECT max(cabinet_name) FROM cabinets c WHERE c.cabinet_id = s.cabinet_id), cabinet_id) AS cabinet_name,
       coalesce(impressions, 0) AS impressions,
       coalesce(clicks, 0) AS clicks,
       coalesce(cost, 0) AS cost
FROM ad_campaign_daily s
