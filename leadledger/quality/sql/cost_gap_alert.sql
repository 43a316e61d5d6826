-- uses: cost_gap
SELECT *,
       coalesce(sum(gap_cost) OVER earlier, 0) / 7 AS baseline_cost,
       7 * gap_cost > 3 * coalesce(sum(gap_cost) OVER earlier, 0) AS is_alert
FROM (SELECT cabinet_id, stat_date, sum(abs(cost))::DECIMAL(30, 6) AS gap_cost FROM cost_gap GROUP BY ALL)
WINDOW earlier AS (
    PARTITION BY cabinet_id ORDER BY stat_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
