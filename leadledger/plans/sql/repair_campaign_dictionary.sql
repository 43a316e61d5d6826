WITH patches AS (
    SELECT DISTINCT ON (campaign_id) * FROM ad_campaign_daily ORDER BY stat_date DESC, cabinet_id DESC
)
SELECT campaign_id,
       coalesce(p.campaign_name, c.campaign_name) AS campaign_name,
       coalesce(p.campaign_type, c.ad_network_type) AS ad_network_type,
       coalesce(p.cabinet_id, c.cabinet_id) AS cabinet_id,
       if(stat_date IS NULL, c.updated_at, TIMESTAMP '2026-07-15') AS updated_at
FROM campaigns c FULL JOIN patches p USING (campaign_id)
