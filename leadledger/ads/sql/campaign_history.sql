WITH days AS (
    SELECT * FROM ad_campaign_daily
    WHERE campaign_name IS NOT NULL
    QUALIFY cabinet_id = max(cabinet_id) OVER (PARTITION BY campaign_id, stat_date)
), starts AS (
    SELECT * FROM days
    QUALIFY [campaign_name, cabinet_id] IS DISTINCT FROM
            lag([campaign_name, cabinet_id]) OVER (PARTITION BY campaign_id ORDER BY stat_date)
)
SELECT campaign_id,
       (row_number() OVER in_time)::INTEGER AS version_no,
       campaign_name,
       cabinet_id,
       stat_date AS valid_from,
       lead(stat_date) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY campaign_id ORDER BY stat_date)
