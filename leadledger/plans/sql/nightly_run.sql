-- with: leads = sync_crm_leads, lead_touches = sync_crm_touches, campaigns = campaign_dictionary
-- with: ad_campaign_daily = load_campaign_facts, ad_criterion_daily = load_criterion_facts
-- uses: criterion_report
SELECT * FROM criterion_report
