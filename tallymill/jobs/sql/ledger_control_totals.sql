SELECT
    CASE
        WHEN l.transaction_id NOT IN (SELECT transaction_id FROM erp_transactions) THEN 'no_transaction'
        WHEN a.account_id IS NULL THEN 'no_account'
        WHEN p.period_id IS NULL THEN 'no_period'
        WHEN is_adjust <> 'F' OR is_quarter <> 'F' OR is_year <> 'F' THEN 'excluded_period'
        WHEN section = 'Unmapped' THEN 'unmapped'
        WHEN code < 4000 THEN 'balance_sheet'
        ELSE 'profit_and_loss'
    END AS disposition,
    count(*) AS line_count,
    count(*) - count(amount) AS null_amounts,
    sum(if(amount > 0, amount, 0)) AS debits,
    -sum(if(amount < 0, amount, 0)) AS credits,
    coalesce(sum(amount), 0) AS net_amount
FROM ledger_lines l
LEFT JOIN $classify_accounts a ON a.account_id = l.account_id
LEFT JOIN accounting_periods p ON p.period_id = l.period_id
GROUP BY 1
