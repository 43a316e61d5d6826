SELECT *,
       clicks / nullif(impressions, 0) AS ctr,
       cost_with_vat / nullif(clicks, 0) AS cpc,
       bounces / nullif(clicks, 0) AS bounce_rate,
       cost_with_vat / nullif(sum(cost_with_vat) OVER (PARTITION BY cabinet_id), 0) AS cost_share,
       cost_with_vat > 0 AND clicks >= 20 AND 2 * bounces > clicks AS should_block
FROM (
    SELECT cabinet_id, placement,
           coalesce(sum(COLUMNS(['impressions', 'clicks', 'bounces'])), 0)::BIGINT,
           coalesce(sum(cost * 1.22), 0)::DECIMAL(34, 8) AS cost_with_vat
    FROM ad_placement_daily
    GROUP BY 1, 2
)
