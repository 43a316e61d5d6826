-- uses: campaign_mart, nightly_campaign_mart
SELECT *, true AS is_changed FROM (FROM nightly_campaign_mart EXCEPT FROM campaign_mart)
UNION ALL
SELECT *, false FROM (FROM nightly_campaign_mart INTERSECT FROM campaign_mart)
