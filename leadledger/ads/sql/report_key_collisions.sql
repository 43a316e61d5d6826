-- uses: fact_versions
SELECT report_kind, stat_date, cabinet_id, campaign_id,
       count(*) FILTER (place = 2) AS contested_keys,
       count(*) AS dropped_versions,
       sum(cost)::DECIMAL(30, 6) AS dropped_cost
FROM fact_versions
WHERE place > 1
GROUP BY ALL
