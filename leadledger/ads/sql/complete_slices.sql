-- uses: report_file_status
WITH fetches AS (
    SELECT cabinet_id, report_date, fetched_at,
           bool_and(status = 'ok')
           AND list_has_all(list(report_kind), ['campaign', 'placement', 'criterion']) AS whole
    FROM report_file_status
    GROUP BY ALL
)
SELECT cabinet_id, report_date,
       count(*) AS fetches,
       count(*) FILTER (whole) AS complete_fetches,
       bool_or(whole) AS is_complete,
       max(fetched_at) FILTER (whole) AS chosen_fetched_at
FROM fetches
GROUP BY ALL
