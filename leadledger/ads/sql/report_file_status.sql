-- uses: report_lines
WITH counted AS (
    SELECT file_id,
           any_value(header) AS header,
           count(*) FILTER (line_no > header_no AND len(cells) = len(header)) AS good,
           count(*) FILTER (line_no > header_no AND len(cells) <> len(header)) AS bad
    FROM report_lines
    GROUP BY file_id
), files AS (
    SELECT DISTINCT *,
           ['Date', 'CampaignId', 'CampaignName', 'CampaignType', 'Impressions', 'Clicks', 'Cost']
           || CASE report_kind
                  WHEN 'placement' THEN ['Placement']
                  WHEN 'criterion' THEN ['AdGroupId', 'AdGroupName', 'CriterionId', 'Criterion', 'Device']
                  ELSE []
              END AS required
    FROM ad_reports
)
SELECT file_id, cabinet_id, report_kind, report_date, fetched_at,
       CASE WHEN body IS NULL OR body = '' THEN 'no_body'
            WHEN good IS NOT NULL AND header IS NULL THEN 'no_header'
            WHEN good > 0 AND NOT list_has_all(header, required) THEN 'missing_columns'
            ELSE 'ok'
       END AS status,
       coalesce(good, 0) AS good_rows,
       coalesce(bad, 0) AS bad_rows
FROM files LEFT JOIN counted USING (file_id)
