-- uses: local_buys, load_days
SELECT estate_buy_id, created_at, date_modified, status_name, custom_status_name,
       contacts_id, contacts_buy_phones, contacts_buy_emails,
       b.* EXCLUDE (estate_buy_id, created_at, date_modified, status_name, custom_status_name, contacts_id)
FROM local_buys b LEFT JOIN crm_contacts USING (contacts_id)
WHERE created_at::DATE IN (FROM load_days) OR date_modified::DATE IN (FROM load_days)
