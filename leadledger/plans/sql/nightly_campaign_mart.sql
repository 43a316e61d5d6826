-- The campaign mart after the nightly loads.
-- with: leads = sync_crm_leads, lead_touches = sync_crm_touches, campaigns = campaign_dictionary
-- with: ad_campaign_daily = load_campaign_facts
-- uses: campaign_mart
SELECT * FROM campaign_mart
