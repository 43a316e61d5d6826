-- uses: criterion_report
SELECT *,
       clicks / nullif(impressions, 0) AS ctr,
       cost_with_vat / nullif(clicks, 0) AS cpc,
       target_leads / nullif(total_leads, 0) AS target_share,
       cost_with_vat / nullif(total_leads, 0) AS cpl,
       cost_with_vat / nullif(target_leads, 0) AS target_cpl,
       cost_with_vat / nullif(deals, 0) AS cpo,
       revenue / nullif(cost_with_vat, 0) AS roas
FROM (
    SELECT year_month, cabinet_id,
           sum(COLUMNS(['impressions', 'clicks']))::BIGINT,
           sum(cost_with_vat)::DECIMAL(34, 8) AS cost_with_vat,
           sum(COLUMNS(['total_leads', 'target_leads', 'deals']))::BIGINT,
           sum(revenue)::DECIMAL(30, 6) AS revenue
    FROM criterion_report
    GROUP BY year_month, cabinet_id
)
