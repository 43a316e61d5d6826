-- uses: best_touch, utm_parse
SELECT DISTINCT ON (estate_buy_id)
       estate_buy_id,
       touch_id,
       [1, 2, 3, 4, 5, 9][list_position(
           [utm_term_norm = project_key, utm_term_norm LIKE pattern, utm_campaign_norm LIKE pattern,
            utm_content_norm LIKE pattern, all_utm_text LIKE pattern, channel LIKE pattern], true)] AS tier,
       project_key, project_name, cabinet_id, cabinet_name
FROM (SELECT *, trim(lower(channel_name), ' ') AS channel FROM best_touch JOIN utm_parse USING (touch_id))
LEFT JOIN (SELECT *, '%' || project_key || '%' AS pattern FROM project_map)
       ON all_utm_text LIKE pattern OR channel LIKE pattern
WHERE is_candidate
ORDER BY tier, length(project_key) DESC, project_key, cabinet_id, project_name, cabinet_name
