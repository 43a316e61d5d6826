-- uses: attributed_leads, nightly_attribution
SELECT buy_id,
       CASE WHEN o.buy_id IS NULL THEN 'added'
            WHEN n.buy_id IS NULL THEN 'dropped'
            WHEN o.campaign_id IS DISTINCT FROM n.campaign_id OR o.cabinet_id IS DISTINCT FROM n.cabinet_id THEN 'moved'
            WHEN o.status_norm <> n.status_norm THEN 'status_changed'
       END AS finding,
       o.campaign_id AS old_campaign_id, n.campaign_id AS new_campaign_id,
       o.cabinet_id AS old_cabinet_id, n.cabinet_id AS new_cabinet_id,
       o.status_norm AS old_status_norm, n.status_norm AS new_status_norm
FROM attributed_leads o FULL JOIN nightly_attribution n USING (buy_id)
WHERE finding IS NOT NULL
