WITH keys AS (
    SELECT 'crm_buys' AS table_name, estate_buy_id AS id FROM crm_buys
    UNION ALL SELECT 'crm_contacts', contacts_id FROM crm_contacts
    UNION ALL SELECT 'crm_utm', id FROM crm_utm
), marked AS (
    SELECT *, count(id) OVER (PARTITION BY table_name, id) > 1 AS repeated FROM keys
)
SELECT table_name,
       count(repeated) AS row_count,
       count(repeated) - count(id) AS null_keys,
       count(DISTINCT id) FILTER (repeated) AS duplicate_keys,
       count(*) FILTER (repeated) AS duplicate_rows,
       duplicate_rows - duplicate_keys AS removed_rows,
       null_keys = 0 AS passed
FROM (VALUES ('crm_buys'), ('crm_contacts'), ('crm_utm')) exports(table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
