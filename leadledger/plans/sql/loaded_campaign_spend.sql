-- uses: loaded_spend
SELECT stat_date, cabinet_id, campaign_id, campaign_name, campaign_type,
       impressions, clicks, cost, created_at, updated_at
FROM loaded_spend
WHERE report_kind = 'campaign'
