-- The CRM's lead rows with date_modified as local time. The bounds are the years 1 and 9999 there.
SELECT * REPLACE (
    timezone('Asia/Yekaterinburg',
             to_timestamp(if(date_modified BETWEEN -62135611353 AND 253402282799, date_modified, NULL)))
    AS date_modified
)
FROM crm_buys
