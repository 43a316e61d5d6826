-- uses: criterion_spend, criterion_leads, criterion_service_rows, cost_gap
WITH exact AS (
    SELECT * EXCLUDE (route) FROM criterion_leads WHERE route = 'exact'
), both_sides AS (
    SELECT s.*, total_leads, target_leads, deals, revenue
    FROM criterion_spend s LEFT JOIN exact USING (stat_date, cabinet_id, campaign_id, ad_group_id, criterion_id)
    UNION ALL BY NAME
    SELECT *, 'Группа не найдена в расходах' AS ad_group_name, 'Criterion не найден в расходах' AS criterion
    FROM exact ANTI JOIN criterion_spend USING (stat_date, cabinet_id, campaign_id, ad_group_id, criterion_id)
), filled AS (
    SELECT * EXCLUDE (impressions, clicks, cost, total_leads, target_leads, deals, revenue),
           coalesce(COLUMNS('^(impressions|clicks|cost|total_leads|target_leads|deals|revenue)$'), 0)
    FROM both_sides
)
SELECT *,
       CASE WHEN cost > 0 THEN if(total_leads > 0, 'paid_criterion_with_leads', 'paid_criterion_no_leads')
            WHEN cost = 0 AND total_leads > 0 THEN 'crm_leads_without_criterion_spend'
            ELSE 'other'
       END AS row_type
FROM filled
UNION ALL SELECT * FROM criterion_service_rows
UNION ALL SELECT * FROM cost_gap
