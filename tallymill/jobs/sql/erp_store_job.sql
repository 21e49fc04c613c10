WITH stored AS (
    SELECT 'erp_transactions' AS table_name, tran_date AS day, transaction_id, NULL AS amount,
        transaction_id NOT IN (SELECT transaction_id FROM transaction_lines
            UNION SELECT transaction_id FROM ledger_lines) AS unmatched
    FROM erp_transactions
    UNION ALL
    SELECT 'transaction_lines', tran_date, transaction_id, amount, tran_date IS NULL
    FROM transaction_lines LEFT JOIN erp_transactions USING (transaction_id)
    UNION ALL
    SELECT 'ledger_lines', start_date, transaction_id, amount, tran_date IS NULL
    FROM ledger_lines LEFT JOIN erp_transactions USING (transaction_id) LEFT JOIN accounting_periods USING (period_id)
)
SELECT table_name, date_trunc('month', day)::date AS month, count(*) AS row_count,
    count(DISTINCT transaction_id) AS transaction_count, count(*) FILTER (unmatched) AS unmatched_rows,
    sum(greatest(amount, 0)) AS debits, sum(greatest(-amount, 0)) AS credits
FROM stored
GROUP BY ALL
