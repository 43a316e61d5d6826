-- uses: path_touches
SELECT utm_source_norm, parsed_campaign_id,
       count(*) FILTER (place = 1) AS first_touch_leads,
       count(*) FILTER (place = steps) AS last_touch_leads,
       sum(1 / steps) AS linear_leads,
       sum(is_target / steps) AS linear_target_leads,
       sum(revenue / steps) AS linear_revenue
FROM path_touches
GROUP BY ALL
