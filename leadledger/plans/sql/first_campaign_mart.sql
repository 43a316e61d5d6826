-- The campaign mart of a warehouse that holds nothing but one run's loads.
-- with: leads = loaded_leads, lead_touches = loaded_touches, campaigns = loaded_campaigns
-- with: ad_campaign_daily = loaded_campaign_spend
-- uses: campaign_mart
SELECT * FROM campaign_mart
