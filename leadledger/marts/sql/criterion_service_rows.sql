-- uses: criterion_leads, criterion_spend
WITH kinds AS (
    SELECT *,
           CASE WHEN route = 'group_only' THEN 'crm_leads_without_criterion'
                WHEN campaign_name = 'Yandex / без распознанной кампании' THEN 'unresolved_yandex'
                ELSE 'crm_leads_without_group'
           END AS row_type
    FROM criterion_leads
    WHERE route <> 'exact'
), names AS (
    SELECT stat_date, cabinet_id, campaign_id, ad_group_id, max(ad_group_name) AS paid_name
    FROM criterion_spend
    GROUP BY ALL
)
SELECT stat_date, cabinet_id, cabinet_name, campaign_id, campaign_name,
       NULL::VARCHAR AS campaign_type,
       coalesce(ad_group_id, 0) AS ad_group_id,
       if(row_type = 'unresolved_yandex', campaign_name,
          coalesce(paid_name, 'CRM-лиды без распознанной группы')) AS ad_group_name,
       0::BIGINT AS criterion_id,
       if(route = 'group_only', 'CRM-лиды без распознанного criterion', '---') AS criterion,
       0::BIGINT AS impressions, 0::BIGINT AS clicks, 0::DECIMAL(20, 6) AS cost,
       total_leads, target_leads, deals, revenue, row_type
FROM kinds LEFT JOIN names USING (stat_date, cabinet_id, campaign_id, ad_group_id)
