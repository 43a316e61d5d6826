-- uses: report_lines, report_file_status
SELECT file_id, line_no, cabinet_id, report_kind, report_date, fetched_at,
       cells[list_position(header, 'Date')] AS stat_date,
       cells[list_position(header, 'CampaignId')] AS campaign_id,
       cells[list_position(header, 'CampaignName')] AS campaign_name,
       cells[list_position(header, 'CampaignType')] AS campaign_type,
       cells[list_position(header, 'Placement')] AS placement,
       cells[list_position(header, 'AdGroupId')] AS ad_group_id,
       cells[list_position(header, 'AdGroupName')] AS ad_group_name,
       cells[list_position(header, 'CriterionId')] AS criterion_id,
       cells[list_position(header, 'Criterion')] AS criterion,
       cells[list_position(header, 'Device')] AS device,
       cells[list_position(header, 'Impressions')] AS impressions,
       cells[list_position(header, 'Clicks')] AS clicks,
       cells[list_position(header, 'Cost')] AS cost,
       cells[list_position(header, 'Bounces')] AS bounces
FROM report_lines JOIN report_file_status USING (file_id)
WHERE status = 'ok' AND line_no > header_no AND len(cells) = len(header)
