-- uses: local_buys
SELECT DISTINCT ON (estate_buy_id)
       estate_buy_id, date_modified, created_at, status_name, custom_status_name, deal_id, deal_sum
FROM (FROM leads UNION ALL BY NAME FROM local_buys)
WHERE estate_buy_id IS NOT NULL
ORDER BY ALL DESC NULLS LAST
