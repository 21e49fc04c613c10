SELECT customer_id, month, sum(amount) AS mrr, 12 * sum(amount) AS arr
FROM $invoice_lines JOIN $classify_accounts USING (account_id)
WHERE code BETWEEN 4000 AND 4099
GROUP BY ALL
