-- Mondays to Fridays, numbered.
SELECT day::date AS day, row_number() OVER (ORDER BY day) AS number
FROM generate_series(DATE '1950-01-01', DATE '2050-12-31', INTERVAL 1 DAY) AS days (day)
WHERE isodow(day) <= 5
