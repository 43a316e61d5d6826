-- The sums of equally labelled lines in each chosen fetch. Of those for one key, place 1 is loaded.
-- uses: report_cells, report_rows, complete_slices
WITH sums AS (
    SELECT r.* EXCLUDE (file_id, line_no, report_date, impressions, clicks, cost, bounces),
           [c.campaign_id, c.campaign_name, c.campaign_type]
           || if(r.report_kind = 'criterion',
                 [c.ad_group_id, c.ad_group_name, c.criterion_id, c.criterion], []) AS labels,
           sum(r.impressions)::BIGINT AS impressions,
           sum(r.clicks)::BIGINT AS clicks,
           sum(r.cost)::DECIMAL(20, 6) AS cost,
           sum(r.bounces)::BIGINT AS bounces
    FROM report_rows r
    JOIN report_cells c ON c.file_id = r.file_id AND c.line_no = r.line_no
    JOIN complete_slices s
      ON s.cabinet_id = r.cabinet_id AND s.report_date = r.report_date AND s.chosen_fetched_at = r.fetched_at
    WHERE r.stat_date = r.report_date AND r.report_kind IN ('campaign', 'placement', 'criterion')
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (
           PARTITION BY report_kind, stat_date, cabinet_id, campaign_id, placement, ad_group_id, criterion_id, device
           ORDER BY labels DESC
       ) AS place
FROM sums
