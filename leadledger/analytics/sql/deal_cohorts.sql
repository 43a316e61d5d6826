-- uses: live_leads
SELECT month_start, cabinet_id,
       count(*) AS total_leads,
       count(*) FILTER (is_closed) AS deals,
       deals - count(days) AS undated_deals,
       count(*) FILTER (days <= 14) AS deals_14d,
       count(*) FILTER (days <= 30) AS deals_30d,
       count(*) FILTER (days <= 60) AS deals_60d,
       median(days)::DOUBLE AS median_lag_days
FROM (
    SELECT month_start, cabinet_id, is_closed,
           if(is_closed AND deal_date >= lead_date, deal_date - lead_date, NULL) AS days
    FROM live_leads JOIN leads ON estate_buy_id = buy_id
)
GROUP BY 1, 2
