-- uses: attributed_leads, best_touch
SELECT buy_id, touch_id, lead_date, campaign_id, cabinet_id, project_name, status_norm, is_target, match_status
FROM attributed_leads JOIN best_touch ON estate_buy_id = buy_id
