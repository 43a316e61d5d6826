-- uses: complete_slices
WITH known AS (
    SELECT cabinet_id FROM cabinets
    UNION SELECT cabinet_id FROM project_map
    UNION SELECT cabinet_id FROM ad_reports
    UNION SELECT cabinet_id FROM ad_campaign_daily
), facts AS (
    SELECT cabinet_id,
           (SELECT count(*) FROM complete_slices s
            WHERE s.cabinet_id = known.cabinet_id AND is_complete
              AND report_date BETWEEN '2026-07-01' AND '2026-07-14') AS complete_days,
           (SELECT coalesce(sum(cost), 0)::DECIMAL(30, 6) FROM ad_campaign_daily s
            WHERE s.cabinet_id = known.cabinet_id) AS stored_cost,
           (SELECT max(stat_date) FROM ad_campaign_daily s
            WHERE s.cabinet_id = known.cabinet_id) AS last_stat_date,
           (SELECT max(cabinet_name) FROM cabinets c
            WHERE c.cabinet_id = known.cabinet_id) AS spend_name,
           (SELECT max(cabinet_name) FROM project_map p
            WHERE p.cabinet_id = known.cabinet_id) AS lead_name
    FROM known
    WHERE cabinet_id IS NOT NULL
)
SELECT cabinet_id,
       CASE WHEN NOT EXISTS (FROM cabinets c WHERE c.cabinet_id = facts.cabinet_id) THEN 'unlisted'
            WHEN complete_days = 0 THEN 'silent'
            WHEN complete_days < 14 THEN 'incomplete'
            ELSE 'ok' END AS finding,
       * EXCLUDE (cabinet_id),
       (spend_name = lead_name) IS TRUE AS names_agree
FROM facts
