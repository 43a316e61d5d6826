-- uses: loaded_campaigns
SELECT * FROM campaigns ANTI JOIN loaded_campaigns USING (campaign_id)
UNION ALL
SELECT * FROM loaded_campaigns
