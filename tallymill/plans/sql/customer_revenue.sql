SELECT customer_id, month, customer_name, sum(amount) AS revenue FROM $invoice_lines GROUP BY ALL
