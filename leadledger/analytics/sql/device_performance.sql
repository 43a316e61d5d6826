SELECT *,
       clicks / nullif(impressions, 0) AS ctr,
       cost_with_vat / nullif(clicks, 0) AS cpc,
       cost_with_vat / nullif(sum(cost_with_vat) OVER (PARTITION BY cabinet_id, campaign_id), 0) AS cost_share
FROM (
    SELECT cabinet_id, campaign_id, device,
           coalesce(sum(COLUMNS(['impressions', 'clicks'])), 0)::BIGINT,
           coalesce(sum(cost * 1.22), 0)::DECIMAL(34, 8) AS cost_with_vat
    FROM ad_criterion_daily
    GROUP BY 1, 2, 3
)
