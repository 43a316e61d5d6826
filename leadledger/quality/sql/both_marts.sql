-- The rows of the campaign mart, as side 1, and those of the criterion mart, as side -1.
-- uses: campaign_mart, criterion_rows
SELECT 1 AS side, stat_date, cabinet_name, impressions, clicks, cost, total_leads, lead AS target_leads FROM campaign_mart
UNION ALL
SELECT -1, stat_date, cabinet_name, impressions, clicks, cost, total_leads, target_leads FROM criterion_rows
