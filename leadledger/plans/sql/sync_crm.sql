-- uses: loaded_leads, loaded_touches
WITH stored AS (
    SELECT 'leads' AS table_name, estate_buy_id AS row_id, updated_at,
           to_json(struct_update(l, updated_at := 0)) AS content
    FROM leads l
    UNION ALL
    SELECT 'lead_touches', id, updated_at, to_json(struct_update(t, updated_at := 0)) FROM lead_touches t
), loaded AS (
    SELECT 'leads' AS table_name, estate_buy_id AS row_id, updated_at,
           to_json(struct_update(l, updated_at := 0)) AS content
    FROM loaded_leads l
    UNION ALL
    SELECT 'lead_touches', id, updated_at, to_json(struct_update(t, updated_at := 0)) FROM loaded_touches t
)
SELECT table_name, row_id,
       CASE WHEN stored.content IS NULL THEN 'inserted'
            WHEN loaded.content IS NULL THEN 'kept'
            WHEN loaded.content = stored.content THEN 'refreshed'
            ELSE 'changed'
       END AS outcome,
       coalesce(loaded.updated_at, stored.updated_at) AS updated_at
FROM stored FULL JOIN loaded USING (table_name, row_id)
