-- The campaign mart after the backfill's loads.
-- with: load_days = backfill_days
-- uses: nightly_campaign_mart
SELECT * FROM nightly_campaign_mart
