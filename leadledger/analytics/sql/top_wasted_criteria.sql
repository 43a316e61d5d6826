-- uses: criterion_rows
SELECT cabinet_id,
       (row_number() OVER (
           PARTITION BY cabinet_id ORDER BY sum(m.cost) DESC, campaign_id, ad_group_id, criterion_id
       ))::INTEGER AS cost_rank,
       campaign_id, ad_group_id, criterion_id,
       max(criterion) AS criterion,
       sum(clicks)::BIGINT AS clicks,
       sum(m.cost)::DECIMAL(30, 6) AS cost,
       count(DISTINCT stat_date) FILTER (m.cost > 0) AS paid_days
FROM criterion_rows m
WHERE criterion_id <> 0
GROUP BY cabinet_id, campaign_id, ad_group_id, criterion_id
HAVING sum(m.cost) > 0 AND sum(total_leads) = 0
QUALIFY cost_rank <= 20
