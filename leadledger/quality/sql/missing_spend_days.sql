WITH expected AS (
    SELECT cabinet_id, unnest(generate_series(min(stat_date), DATE '2026-07-14', INTERVAL 1 DAY))::DATE AS stat_date
    FROM ad_campaign_daily
    WHERE stat_date BETWEEN '2026-01-01' AND '2026-07-14'
    GROUP BY cabinet_id
), missing AS (
    SELECT *, stat_date - (row_number() OVER (PARTITION BY cabinet_id ORDER BY stat_date))::INTEGER AS outage
    FROM expected ANTI JOIN ad_campaign_daily USING (cabinet_id, stat_date)
)
SELECT cabinet_id, min(stat_date) AS first_date, max(stat_date) AS last_date,
       count(*)::INTEGER AS missing_days, last_date = '2026-07-14' AS is_ongoing
FROM missing
GROUP BY cabinet_id, outage
