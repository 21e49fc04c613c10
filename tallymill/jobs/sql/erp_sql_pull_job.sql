SELECT
    c.customer_id,
    customer_name,
    count(DISTINCT transaction_id) AS invoice_count,
    coalesce(sum(amount) FILTER (is_mainline = 'F'), 0) AS invoiced_amount,
    date_trunc('month', max(tran_date))::date AS last_invoice_month
FROM erp_customers c
LEFT JOIN erp_transactions t ON t.customer_id = c.customer_id AND tran_type = 'CustInvc'
LEFT JOIN transaction_lines USING (transaction_id)
WHERE is_inactive = 'F'
GROUP BY ALL
