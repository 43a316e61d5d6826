SELECT max(created_at)::DATE AS max_created_date,
       max(date_modified)::DATE AS max_modified_date,
       count(*) FILTER (created_at >= '2026-07-07' OR date_modified >= '2026-07-07') AS changed_last_7_days
FROM leads
