-- uses: attributed_leads
SELECT min(lead_date) AS min_lead_date,
       max(lead_date) AS max_lead_date,
       count(*) AS row_count,
       count(*) FILTER (lead_date BETWEEN '2026-06-30' AND '2026-07-14') AS leads_last_14_days,
       count(*) FILTER (lead_date >= '2026-07-07') AS leads_last_7_days,
       count(*) FILTER (lead_date >= '2026-07-07' AND campaign_id IS NULL) AS unresolved_last_7_days
FROM attributed_leads
