-- uses: local_buys
WITH source AS (
    SELECT estate_buy_id, max(date_modified) AS source_modified
    FROM local_buys
    WHERE estate_buy_id IS NOT NULL
    GROUP BY ALL
)
SELECT estate_buy_id,
       CASE WHEN leads.estate_buy_id IS NULL THEN 'missing'
            WHEN source.estate_buy_id IS NULL THEN 'erased'
            WHEN source_modified > coalesce(date_modified, '-infinity') THEN 'stale'
       END AS finding,
       source_modified,
       date_modified AS stored_modified
FROM source FULL JOIN leads USING (estate_buy_id)
WHERE finding IS NOT NULL
