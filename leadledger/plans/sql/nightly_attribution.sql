-- The audit table after the nightly loads.
-- with: leads = sync_crm_leads, lead_touches = sync_crm_touches, campaigns = campaign_dictionary
-- uses: attributed_leads
SELECT * FROM attributed_leads
