-- uses: replaced_slices, loaded_spend
SELECT * FROM ad_placement_daily ANTI JOIN replaced_slices USING (cabinet_id, stat_date)
UNION ALL
SELECT stat_date, cabinet_id, campaign_id, campaign_name, campaign_type, placement,
       impressions, clicks, cost, bounces, created_at, updated_at
FROM loaded_spend
WHERE report_kind = 'placement'
