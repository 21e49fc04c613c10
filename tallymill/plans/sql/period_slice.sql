SELECT period, transaction_id, period_start, period_end, tran_type, tran_date, customer_id
FROM (VALUES
    ('TTM', DATE '2025-05-01', DATE '2026-05-01'),
    ('2026-Q1', DATE '2026-01-01', DATE '2026-04-01'),
    ('2026-04', DATE '2026-04-01', DATE '2026-05-01'),
    ('2025-01:2025-12', DATE '2025-01-01', DATE '2025-12-01')
) AS periods (period, period_start, period_end)
JOIN erp_transactions ON tran_date >= period_start AND tran_date < period_end
