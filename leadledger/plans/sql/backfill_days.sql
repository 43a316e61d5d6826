-- The days of the default backfill.
SELECT unnest(generate_series(DATE '2026-06-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE
