-- uses: lead_status, best_touch, utm_parse, project_match
WITH found AS (
    SELECT p.*,
           c.campaign_id,
           c.campaign_name,
           coalesce(c.cabinet_id, p.cabinet_id) AS cabinet,
           coalesce((SELECT max(m.cabinet_name) FROM project_map m WHERE m.cabinet_id = c.cabinet_id),
                    p.cabinet_name) AS cabinet_title,
           CASE WHEN c.campaign_id IS NOT NULL THEN 1 WHEN p.cabinet_id IS NOT NULL THEN 2 ELSE 3 END AS outcome
    FROM project_match p
    JOIN utm_parse USING (touch_id)
    LEFT JOIN campaigns c ON c.campaign_id = parsed_campaign_id
)
SELECT buy_id, lead_date, lead_created_at, date_modified, buy_updated_at,
       campaign_id,
       if(outcome = 1, campaign_name, 'Yandex / без распознанной кампании') AS campaign_name,
       cabinet AS cabinet_id,
       cabinet_title AS cabinet_name,
       coalesce(project_name, cabinet_title) AS project_name,
       status_human, status_norm, is_target, deal_id, deal_sum,
       best_touch.* EXCLUDE (estate_buy_id, touch_id, touch_class, date_added),
       parsed_campaign_id, parsed_ad_group_id, parsed_phrase_id, all_utm_text,
       ['matched_campaign', 'unresolved_campaign_cabinet_matched', 'unresolved_campaign'][outcome] AS match_status,
       ['campaign_id_from_utm_tokens',
        'campaign_not_resolved / cabinet_by_project_key',
        'campaign_not_resolved / cabinet_not_resolved'][outcome] AS match_method,
       'lead_touches' AS utm_source_table,
       TIMESTAMP '2026-07-15' AS loaded_at
FROM found
JOIN best_touch USING (touch_id)
JOIN utm_parse USING (touch_id)
JOIN lead_status ON buy_id = found.estate_buy_id
