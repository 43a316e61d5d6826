-- uses: lead_status, best_touch, utm_parse
SELECT date_trunc('month', lead_date)::DATE AS month_start, utm_source_norm, utm_medium_norm,
       count(*) AS total_leads,
       sum(is_target)::BIGINT AS target_leads,
       count(*) FILTER (is_closed) AS deals,
       sum(if(is_closed, deal_sum, 0))::DECIMAL(30, 6) AS revenue,
       avg(is_target) AS target_share
FROM lead_status LEFT JOIN best_touch ON estate_buy_id = buy_id LEFT JOIN utm_parse USING (touch_id)
WHERE NOT is_deleted
GROUP BY ALL
