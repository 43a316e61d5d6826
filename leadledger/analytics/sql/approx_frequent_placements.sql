SELECT placement, count(*) AS estimated_rows
FROM ad_placement_daily
GROUP BY placement
HAVING 200 * count(*) >= (SELECT count(*) FROM ad_placement_daily)
