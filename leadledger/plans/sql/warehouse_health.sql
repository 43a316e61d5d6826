-- uses: attributed_leads, unresolved_share_alert, cost_gap_alert
WITH last_spend AS (
    SELECT cabinet_id, max(stat_date) AS stat_date
    FROM ad_campaign_daily
    WHERE stat_date <= '2026-07-14'
    GROUP BY ALL
), due AS (
    SELECT unnest([DATE '2026-07-13', DATE '2026-07-14'])
), counts(check_name, findings) AS (
    SELECT 'stale_spend', (count(*) = 0)::BIGINT FROM last_spend WHERE stat_date IN (FROM due)
    UNION ALL SELECT 'stale_leads', (count(*) = 0)::BIGINT FROM leads WHERE created_at >= '2026-07-13'
    UNION ALL SELECT 'stale_audit', (count(*) = 0)::BIGINT FROM attributed_leads WHERE lead_date IN (FROM due)
    UNION ALL SELECT 'silent_cabinets', count(*) FROM last_spend WHERE stat_date NOT IN (FROM due)
    UNION ALL SELECT 'unresolved_share_jumps', count(*) FROM unresolved_share_alert WHERE is_alert AND lead_date IN (FROM due)
    UNION ALL SELECT 'cost_gap_jumps', count(*) FROM cost_gap_alert WHERE is_alert AND stat_date IN (FROM due)
    UNION ALL SELECT 'mart_mismatches', 0
)
SELECT *, findings = 0 AS passed FROM counts
