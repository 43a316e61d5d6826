-- uses: report_cells
WITH parsed AS (
    SELECT *,
           report_kind = 'placement' AS by_site,
           report_kind = 'criterion' AS by_criterion,
           list_transform(
               [campaign_id, ad_group_id, criterion_id, impressions, clicks, cost, bounces],
               lambda cell: coalesce(
                   TRY_CAST(regexp_extract(cell, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT), 0)
           ) AS numbers
    FROM report_cells
)
SELECT file_id, line_no, cabinet_id, report_kind, report_date, fetched_at,
       CASE WHEN regexp_full_match(stat_date, '\d{4}-\d\d-\d\d') AND stat_date >= '0001'
            THEN TRY_CAST(stat_date AS DATE)
       END AS stat_date,
       numbers[1] AS campaign_id,
       campaign_name,
       campaign_type,
       if(by_site, regexp_replace(placement, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), NULL) AS placement,
       if(by_criterion, numbers[2], NULL) AS ad_group_id,
       if(by_criterion, ad_group_name, NULL) AS ad_group_name,
       if(by_criterion, numbers[3], NULL) AS criterion_id,
       if(by_criterion, criterion, NULL) AS criterion,
       if(by_criterion, device, NULL) AS device,
       numbers[4] AS impressions,
       numbers[5] AS clicks,
       (numbers[6]::DECIMAL(25, 0) * 0.000001)::DECIMAL(20, 6) AS cost,
       if(by_site, numbers[7], NULL) AS bounces
FROM parsed
