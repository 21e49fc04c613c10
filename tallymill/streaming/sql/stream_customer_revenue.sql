SELECT
    customer_id, month, count(DISTINCT transaction_id) AS invoice_count, sum(amount) AS revenue,
    12 * sum(amount) AS arr,
    max(created_at) AS last_entered_at
FROM $invoice_lines
GROUP BY ALL
