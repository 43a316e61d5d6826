-- uses: control_totals, detail_totals
SELECT stat_date, cabinet_id, cabinet_name, campaign_id, campaign_name, NULL::VARCHAR AS campaign_type,
       0::BIGINT AS ad_group_id, 'Расход без детализации группы / criterion' AS ad_group_name,
       0::BIGINT AS criterion_id, '---' AS criterion,
       whole.impressions - coalesce(part.impressions, 0) AS impressions,
       whole.clicks - coalesce(part.clicks, 0) AS clicks,
       (whole.cost - coalesce(part.cost, 0))::DECIMAL(20, 6) AS cost,
       0::BIGINT AS total_leads, 0::BIGINT AS target_leads, 0::BIGINT AS deals, 0::DECIMAL(20, 6) AS revenue,
       'cost_gap' AS row_type
FROM control_totals whole LEFT JOIN detail_totals part USING (stat_date, cabinet_id, campaign_id)
WHERE (whole.impressions, whole.clicks, round(whole.cost, 4))
   <> (coalesce(part.impressions, 0), coalesce(part.clicks, 0), round(coalesce(part.cost, 0), 4))
