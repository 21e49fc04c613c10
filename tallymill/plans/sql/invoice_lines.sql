-- Detail lines of invoices to known customers.
SELECT customer_id, customer_name, transaction_id, created_at, date_trunc('month', tran_date)::date AS month,
    account_id, coalesce(amount, 0) AS amount
FROM transaction_lines JOIN erp_transactions USING (transaction_id) JOIN erp_customers USING (customer_id)
WHERE is_mainline = 'F' AND tran_type = 'CustInvc'
