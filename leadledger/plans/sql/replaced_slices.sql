-- The cabinet-days that the load replaces.
-- uses: complete_slices, load_days
SELECT cabinet_id, report_date AS stat_date, chosen_fetched_at AS fetched_at
FROM complete_slices
WHERE is_complete AND report_date IN (FROM load_days)
