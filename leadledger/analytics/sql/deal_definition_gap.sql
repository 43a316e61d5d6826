-- uses: live_leads
SELECT month_start, cabinet_id,
       count(*) FILTER (deal_id > 0) AS deals_by_id,
       count(*) FILTER (is_closed) AS deals_by_status,
       count(*) FILTER (deal_id > 0 AND NOT is_closed) AS id_only,
       count(*) FILTER (is_closed AND (deal_id > 0) IS NOT TRUE) AS status_only,
       sum(deal_sum)::DECIMAL(30, 6) AS total_deal_sum,
       sum(if(is_closed, deal_sum, 0))::DECIMAL(30, 6) AS revenue
FROM live_leads
GROUP BY ALL
