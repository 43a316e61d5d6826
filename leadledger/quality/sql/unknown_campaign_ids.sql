-- uses: live_leads
SELECT parsed_campaign_id AS campaign_id,
       count(*) AS total_leads,
       sum(is_target)::BIGINT AS target_leads,
       min(lead_date) AS first_lead_date,
       max(lead_date) AS last_lead_date,
       parsed_campaign_id IN (SELECT s.campaign_id FROM ad_campaign_daily s) AS has_spend
FROM live_leads
WHERE parsed_campaign_id NOT IN (SELECT c.campaign_id FROM campaigns c) AND parsed_campaign_id IS NOT NULL
GROUP BY parsed_campaign_id
