-- uses: attributed_leads, project_match
WITH keys AS (
    SELECT project_key, count(DISTINCT cabinet_id) AS map_cabinets
    FROM project_map
    WHERE project_key IS NOT NULL
    GROUP BY ALL
), wins AS (
    SELECT project_key, match_status, a.cabinet_id <> p.cabinet_id AS elsewhere
    FROM attributed_leads a JOIN project_match p ON estate_buy_id = buy_id
)
SELECT project_key, map_cabinets,
       project_key = replace(trim(lower(project_key), ' '), 'ё', 'е') AS is_normalized,
       count(match_status) AS won_leads,
       count(*) FILTER (match_status = 'unresolved_campaign_cabinet_matched') AS fallback_leads,
       count(*) FILTER (match_status = 'matched_campaign' AND elsewhere) AS conflict_leads
FROM keys LEFT JOIN wins USING (project_key)
GROUP BY ALL
