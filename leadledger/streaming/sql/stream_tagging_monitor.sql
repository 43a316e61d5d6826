-- with: lead_touches = numbered_touch_versions
-- uses: utm_parse
WITH touches AS (
    SELECT date_trunc('hour', date_added) AS hour_start, source_id,
           bool_or(is_candidate) AS is_ad,
           count(parsed_campaign_id) FILTER (is_candidate) > 0 AS is_tagged
    FROM lead_touches JOIN utm_parse ON touch_id = id
    GROUP BY ALL
)
SELECT hour_start,
       count(*) AS touches,
       count(*) FILTER (is_ad) AS ad_touches,
       count(*) FILTER (is_ad AND NOT is_tagged) AS untagged_touches
FROM touches
GROUP BY hour_start
