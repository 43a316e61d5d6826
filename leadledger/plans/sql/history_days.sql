-- The days of the default full load.
SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-07-14', INTERVAL 1 DAY))::DATE
