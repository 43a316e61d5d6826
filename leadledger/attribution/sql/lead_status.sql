SELECT estate_buy_id AS buy_id,
       created_at::DATE AS lead_date,
       created_at AS lead_created_at,
       date_modified,
       updated_at AS buy_updated_at,
       CASE WHEN custom_status_name <> '' THEN custom_status_name ELSE coalesce(status_name, '') END AS status_human,
       trim(lower(status_human), ' ') AS status_norm,
       (status_norm IN ('сделка проведена', 'сделка совершена', 'бронь', 'сделка в работе', 'подбор'))::INTEGER AS is_target,
       status_norm IN ('сделка проведена', 'сделка совершена') AS is_closed,
       status_norm = 'удалено' AS is_deleted,
       deal_id,
       coalesce(deal_sum, 0) AS deal_sum
FROM leads
WHERE created_at IS NOT NULL
