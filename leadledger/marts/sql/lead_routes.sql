-- uses: live_leads, best_touch, utm_parse
SELECT buy_id, lead_date AS stat_date, cabinet_id,
       coalesce(campaign_id, 0)::VARCHAR AS campaign_id,
       u.parsed_ad_group_id AS ad_group_id,
       if(ad_group_id IS NULL, NULL, parsed_criterion_id) AS criterion_id,
       CASE WHEN criterion_id IS NOT NULL THEN 'exact'
            WHEN ad_group_id IS NOT NULL THEN 'group_only'
            ELSE 'no_group'
       END AS route
FROM live_leads JOIN best_touch ON estate_buy_id = buy_id JOIN utm_parse u USING (touch_id)
