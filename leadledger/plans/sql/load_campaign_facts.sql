-- uses: replaced_slices, loaded_campaign_spend
SELECT * FROM ad_campaign_daily ANTI JOIN replaced_slices USING (cabinet_id, stat_date)
UNION ALL
SELECT * FROM loaded_campaign_spend
