SELECT
    l.transaction_id, tran_type, tran_date, t.transaction_id IS NOT NULL AS has_header, count(*) AS line_count,
    sum(if(amount > 0, amount, 0)) AS debits, -sum(if(amount < 0, amount, 0)) AS credits,
    coalesce(sum(amount), 0) AS imbalance
FROM ledger_lines l LEFT JOIN erp_transactions t ON t.transaction_id = l.transaction_id
GROUP BY 1, 2, 3, 4
HAVING imbalance <> 0 OR NOT has_header
