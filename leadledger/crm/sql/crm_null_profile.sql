WITH filled AS (
    SELECT 'crm_buys' AS table_name, count(*) AS all_rows, count(COLUMNS(*)) FROM crm_buys
    UNION ALL BY NAME
    SELECT 'crm_contacts' AS table_name, count(*) AS all_rows, count(COLUMNS(*)) FROM crm_contacts
    UNION ALL BY NAME
    SELECT 'crm_utm' AS table_name, count(*) AS all_rows, count(COLUMNS(*)) FROM crm_utm
)
SELECT table_name, column_name, all_rows - present AS null_count, null_count / all_rows AS null_share
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, all_rows)) INTO NAME column_name VALUE present)
WHERE present < all_rows
