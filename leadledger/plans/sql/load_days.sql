-- The days of the default run: the month to date.
SELECT unnest(generate_series(DATE '2026-07-01', DATE '2026-07-14', INTERVAL 1 DAY))::DATE
