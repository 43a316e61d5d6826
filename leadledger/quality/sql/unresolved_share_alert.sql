-- uses: attributed_leads
WITH days AS (
    SELECT lead_date, count(*) AS total_leads, count(*) - count(campaign_id) AS unresolved_leads
    FROM attributed_leads
    GROUP BY ALL
)
SELECT *,
       unresolved_leads / total_leads AS unresolved_share,
       sum(unresolved_leads) OVER earlier / sum(total_leads) OVER earlier AS baseline_share,
       coalesce(2 * unresolved_leads * sum(total_leads) OVER earlier
                > 3 * total_leads * sum(unresolved_leads) OVER earlier, false) AS is_alert
FROM days
WINDOW earlier AS (ORDER BY lead_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
