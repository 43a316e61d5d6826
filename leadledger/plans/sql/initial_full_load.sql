-- with: load_days = history_days
-- uses: first_campaign_mart
SELECT * FROM first_campaign_mart
