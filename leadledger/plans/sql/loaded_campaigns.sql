-- The entries that the load writes into the dictionary.
-- uses: report_rows, replaced_slices
SELECT DISTINCT ON (campaign_id)
       campaign_id, campaign_name, campaign_type AS ad_network_type, cabinet_id,
       TIMESTAMP '2026-07-15' AS updated_at
FROM report_rows JOIN replaced_slices s USING (cabinet_id, fetched_at)
WHERE report_kind = 'campaign' AND report_date = s.stat_date
ORDER BY cabinet_id DESC, report_date DESC, file_id, line_no
