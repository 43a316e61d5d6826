-- The attributed leads that count in reports.
-- uses: attributed_leads, lead_status
SELECT a.*, is_closed, date_trunc('month', a.lead_date)::DATE AS month_start
FROM attributed_leads a JOIN lead_status USING (buy_id)
WHERE NOT is_deleted
