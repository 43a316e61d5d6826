-- uses: attributed_leads
SELECT lead_date, buy_id, campaign_name, cabinet_name, parsed_campaign_id,
       COLUMNS('^utm_(source|medium|campaign|content|term)$'), match_status, match_method
FROM attributed_leads
WHERE campaign_id IS NULL
QUALIFY row_number() OVER (ORDER BY lead_date DESC, buy_id DESC) <= 200
