SELECT max(stat_date) AS max_date, count(*) FILTER (stat_date >= '2026-07-07') AS rows_last_7_days
FROM ad_campaign_daily
