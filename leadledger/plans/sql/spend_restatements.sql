-- uses: load_campaign_facts
WITH compared AS (
    SELECT stat_date, cabinet_id, campaign_id,
           CASE WHEN o.campaign_id IS NULL THEN 'added' WHEN n.campaign_id IS NULL THEN 'removed' ELSE 'restated' END AS finding,
           coalesce(o.cost, 0) AS old_cost,
           coalesce(n.cost, 0) AS new_cost,
           coalesce(n.impressions, 0) - coalesce(o.impressions, 0) AS diff_impressions,
           coalesce(n.clicks, 0) - coalesce(o.clicks, 0) AS diff_clicks,
           (new_cost - old_cost)::DECIMAL(30, 6) AS diff_cost
    FROM ad_campaign_daily o FULL JOIN load_campaign_facts n USING (stat_date, cabinet_id, campaign_id)
)
SELECT * FROM compared SEMI JOIN ad_campaign_daily USING (stat_date, cabinet_id)
WHERE finding <> 'restated' OR (diff_impressions, diff_clicks, diff_cost) <> (0, 0, 0)
