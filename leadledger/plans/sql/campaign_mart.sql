-- uses: campaign_spend, campaign_leads
WITH filled AS (
    SELECT stat_date,
           campaign_id::VARCHAR AS campaign_id,
           coalesce(s.campaign_name, l.campaign_name) AS campaign_name,
           cabinet_id,
           coalesce(s.cabinet_name, l.cabinet_name) AS cabinet_name,
           '' AS placement, '' AS device, '0' AS ad_group_id, '--' AS ad_group_name, '0' AS criterion_id, '---' AS criterion,
           coalesce(COLUMNS('^(impressions|clicks|cost|total_leads|lead|total_deals|total_deal_sum)$'), 0),
           status_human, utm_source, utm_medium, project_name, match_status, match_method
    FROM campaign_spend s FULL JOIN campaign_leads l USING (stat_date, cabinet_id, campaign_id)
)
SELECT *,
       CASE WHEN campaign_name = 'Yandex / без распознанной кампании' THEN 'unresolved_yandex'
            WHEN cost > 0 THEN if(total_leads > 0, 'paid_campaign_with_leads', 'paid_campaign_no_leads')
            WHEN (impressions, clicks, cost) = (0, 0, 0) AND total_leads > 0 THEN 'crm_leads_without_spend'
            ELSE 'other'
       END AS row_type
FROM filled
