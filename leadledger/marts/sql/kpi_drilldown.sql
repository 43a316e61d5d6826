-- uses: criterion_report
SELECT *,
       clicks / nullif(impressions, 0) AS ctr,
       cost_with_vat / nullif(clicks, 0) AS cpc,
       target_leads / nullif(total_leads, 0) AS target_share,
       cost_with_vat / nullif(total_leads, 0) AS cpl,
       cost_with_vat / nullif(target_leads, 0) AS target_cpl,
       cost_with_vat / nullif(deals, 0) AS cpo,
       revenue / nullif(cost_with_vat, 0) AS roas
FROM (
    SELECT (4 - bit_count(grouping(cabinet_id, campaign_id, ad_group_id, criterion_id)))::INTEGER AS depth,
           cabinet_id, campaign_id, ad_group_id, criterion_id,
           coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(clicks), 0)::BIGINT AS clicks,
           coalesce(sum(cost_with_vat), 0)::DECIMAL(34, 8) AS cost_with_vat,
           coalesce(sum(total_leads), 0)::BIGINT AS total_leads,
           coalesce(sum(target_leads), 0)::BIGINT AS target_leads,
           coalesce(sum(deals), 0)::BIGINT AS deals,
           coalesce(sum(revenue), 0)::DECIMAL(30, 6) AS revenue
    FROM criterion_report
    GROUP BY ROLLUP (cabinet_id, campaign_id, ad_group_id, criterion_id)
)
