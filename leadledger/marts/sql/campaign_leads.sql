-- uses: live_leads
WITH ranked AS (
    SELECT *,
           list_position(['сделка проведена', 'сделка совершена', 'бронь', 'сделка в работе', 'подбор'], status_norm) AS priority,
           count(*) OVER (PARTITION BY lead_date, cabinet_id, campaign_id, status_human) AS frequency
    FROM live_leads
)
SELECT lead_date AS stat_date, cabinet_id, campaign_id,
       max(campaign_name) AS campaign_name,
       max(cabinet_name) AS cabinet_name,
       count(*) AS total_leads,
       sum(is_target)::BIGINT AS lead,
       count(*) FILTER (deal_id > 0) AS total_deals,
       sum(deal_sum)::DECIMAL(20, 6) AS total_deal_sum,
       coalesce(first(status_human ORDER BY priority, status_human DESC) FILTER (priority > 0),
                first(status_human ORDER BY frequency DESC, status_human)) AS status_human,
       min(utm_source) AS utm_source,
       min(utm_medium) AS utm_medium,
       min(project_name) AS project_name,
       min(match_status) AS match_status,
       min(match_method) AS match_method
FROM ranked
GROUP BY lead_date, cabinet_id, campaign_id
