-- Every month up to the one being closed.
SELECT unnest(generate_series(DATE '1900-01-01', DATE '2026-04-01', INTERVAL 1 MONTH))::date AS month
