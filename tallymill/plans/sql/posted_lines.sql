-- Ledger lines with a header, an account and an ordinary period; in_pl marks those on the income statement.
SELECT
    l.transaction_id, l.line_no, l.account_id, l.subsidiary_id, l.department_id, coalesce(l.amount, 0) AS amount,
    t.tran_type, t.tran_date, t.created_at,
    a.account_number, a.account_name, a.account_type,
    c.code, c.section, c.line_item, c.section <> 'Unmapped' AND c.code >= 4000 AS in_pl,
    p.period_name, p.start_date AS period_start, date_trunc('month', p.start_date)::date AS month
FROM ledger_lines l
JOIN erp_transactions t ON t.transaction_id = l.transaction_id
JOIN gl_accounts a ON a.account_id = l.account_id
JOIN $classify_accounts c ON c.account_id = l.account_id
JOIN accounting_periods p ON p.period_id = l.period_id
WHERE p.is_adjust = 'F' AND p.is_quarter = 'F' AND p.is_year = 'F'
