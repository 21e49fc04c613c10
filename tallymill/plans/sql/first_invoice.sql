SELECT customer_id, min(tran_date) AS first_invoice_date, date_trunc('quarter', min(tran_date))::date AS signup_quarter
FROM erp_transactions WHERE tran_type = 'CustInvc'
GROUP BY ALL
