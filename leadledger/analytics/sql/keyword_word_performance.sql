-- uses: criterion_rows
WITH sums AS (
    SELECT cabinet_id, campaign_id, ad_group_id, criterion_id,
           sum(COLUMNS(['impressions', 'clicks', 'cost', 'total_leads', 'target_leads']))
    FROM criterion_rows
    WHERE criterion_id <> 0
    GROUP BY ALL
), texts AS (
    SELECT cabinet_id, campaign_id::VARCHAR AS campaign_id, ad_group_id, criterion_id,
           string_split(replace(lower(max(criterion)), 'ё', 'е'), ' ') AS pieces
    FROM ad_criterion_daily
    GROUP BY ALL
), words AS (
    SELECT *, unnest(list_distinct(flatten(
               [regexp_extract_all(piece, '[\pL\p{Nd}]+') FOR piece IN pieces IF piece NOT LIKE '-%']
           ))) AS word
    FROM sums JOIN texts USING (cabinet_id, campaign_id, ad_group_id, criterion_id)
)
SELECT *, cost_with_vat / nullif(total_leads, 0) AS cpl,
       cost_with_vat / nullif(target_leads, 0) AS target_cpl
FROM (
    SELECT cabinet_id, word, count(*) AS criteria,
           sum(COLUMNS(['impressions', 'clicks']))::BIGINT,
           (sum(cost) * 1.22)::DECIMAL(34, 8) AS cost_with_vat,
           sum(COLUMNS(['total_leads', 'target_leads']))::BIGINT
    FROM words
    GROUP BY ALL
)
