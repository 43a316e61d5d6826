-- uses: lead_status, best_touch, utm_parse, ad_sources
WITH histories AS (
    SELECT estate_buy_id, count(*) AS seen, bool_or(is_candidate) AS any_ad
    FROM lead_touches JOIN utm_parse ON touch_id = id
    GROUP BY ALL
)
SELECT buy_id, lead_date, is_target,
       CASE WHEN any_ad THEN 'hidden_by_other_touch'
            WHEN utm_source_norm IN (FROM ad_sources) THEN 'medium_not_listed'
            WHEN trim(lower(leads.utm_source), ' ') IN (FROM ad_sources) THEN 'own_tags_only'
       END AS reason,
       coalesce(seen, 0) AS touches
FROM lead_status
JOIN leads ON estate_buy_id = buy_id
LEFT JOIN histories USING (estate_buy_id)
LEFT JOIN best_touch USING (estate_buy_id)
LEFT JOIN utm_parse USING (touch_id)
WHERE is_candidate IS NOT TRUE AND reason IS NOT NULL
