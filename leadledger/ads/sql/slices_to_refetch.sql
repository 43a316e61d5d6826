-- uses: load_calendar, complete_slices
SELECT DISTINCT cabinet_id, report_date,
       coalesce(s.fetches, 0) AS fetches,
       if(s.fetches > 0, 'no_complete_fetch', 'no_files') AS reason
FROM load_calendar LEFT JOIN complete_slices s USING (cabinet_id, report_date)
WHERE in_month_load AND is_complete IS NOT TRUE
