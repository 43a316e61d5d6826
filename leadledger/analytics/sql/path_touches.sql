-- The touches on each live lead's path, with their place on it and its length.
-- uses: lead_status, utm_parse
SELECT buy_id, is_target, if(is_closed, deal_sum, 0) AS revenue, utm_source_norm, parsed_campaign_id,
       row_number() OVER (PARTITION BY buy_id ORDER BY date_added, id) AS place,
       count(*) OVER (PARTITION BY buy_id) AS steps
FROM lead_status
JOIN lead_touches ON estate_buy_id = buy_id AND date_added <= lead_created_at
JOIN utm_parse ON touch_id = id
WHERE NOT is_deleted
