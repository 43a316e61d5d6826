-- uses: campaign_mart
SELECT cabinet_id,
       count(*) AS day_count,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       avg(y) - slope * avg(x) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x) ^ 2, NULL) AS r_squared
FROM (
    SELECT cabinet_id, stat_date, sum(cost) / 1000 AS x, sum(total_leads) AS y
    FROM campaign_mart
    WHERE cabinet_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY cabinet_id
