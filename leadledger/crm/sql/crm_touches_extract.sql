-- uses: load_days
SELECT * FROM crm_utm
WHERE date_added::DATE IN (FROM load_days) OR updated_at::DATE IN (FROM load_days)
