WITH sums AS (
    SELECT grain, stat_date, cabinet_id, campaign_id,
           coalesce(sum(impressions), 0)::BIGINT AS i,
           coalesce(sum(clicks), 0)::BIGINT AS k,
           coalesce(sum(cost), 0)::DECIMAL(30, 6) AS m,
           [i, k, round(m, 4)] AS compared
    FROM (SELECT 1 AS grain, * FROM ad_campaign_daily
          UNION ALL BY NAME SELECT 2 AS grain, * FROM ad_placement_daily
          UNION ALL BY NAME SELECT 3 AS grain, * FROM ad_criterion_daily)
    GROUP BY 1, 2, 3, 4
)
SELECT stat_date, cabinet_id, campaign_id,
       CASE WHEN a.grain IS NULL THEN 'no_campaign_row'
            WHEN c.grain IS NULL THEN 'no_criterion_rows'
            WHEN p.grain IS NULL THEN 'no_placement_rows'
            WHEN a.compared <> p.compared OR a.compared <> c.compared THEN 'totals_differ'
       END AS finding,
       a.i AS campaign_impressions, a.k AS campaign_clicks, a.m AS campaign_cost,
       p.i AS placement_impressions, p.k AS placement_clicks, p.m AS placement_cost,
       c.i AS criterion_impressions, c.k AS criterion_clicks, c.m AS criterion_cost
FROM (FROM sums WHERE grain = 1) a
FULL JOIN (FROM sums WHERE grain = 2) p USING (stat_date, cabinet_id, campaign_id)
FULL JOIN (FROM sums WHERE grain = 3) c USING (stat_date, cabinet_id, campaign_id)
WHERE finding IS NOT NULL
