-- uses: crm_leads_extract
SELECT estate_buy_id, created_at, date_modified, status_name, custom_status_name
FROM crm_leads_extract
QUALIFY count(estate_buy_id) OVER (PARTITION BY estate_buy_id) > 1
ORDER BY ALL NULLS FIRST
LIMIT 50
