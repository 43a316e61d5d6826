-- uses: live_leads
WITH paid AS (
    SELECT DISTINCT ON (campaign_id, stat_date) * FROM ad_campaign_daily WHERE cost > 0 ORDER BY cost DESC, cabinet_id
)
SELECT buy_id, lead_date, l.campaign_id, l.cabinet_id,
       stat_date AS spend_date,
       p.cabinet_id AS spend_cabinet_id,
       (lead_date - stat_date)::INTEGER AS lag_days
FROM live_leads l ASOF LEFT JOIN paid p ON l.campaign_id = p.campaign_id AND lead_date >= stat_date
WHERE match_status = 'matched_campaign'
