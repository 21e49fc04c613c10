WITH billed AS (
    SELECT customer_id, month, sum(amount) AS mrr, count(DISTINCT transaction_id) AS invoices
    FROM $invoice_lines JOIN $classify_accounts USING (account_id)
    WHERE code BETWEEN 4000 AND 4099 AND month <= DATE '2026-04-01'
    GROUP BY ALL
)
SELECT
    paid.customer_id,
    (paid.month + INTERVAL 1 MONTH)::date AS gap_start,
    coalesce(resumed.month - INTERVAL 1 MONTH, DATE '2026-04-01')::date AS gap_end,
    date_diff('month', paid.month, gap_end)::int AS months_missed,
    paid.mrr AS mrr_before,
    paid.mrr * months_missed AS expected_amount,
    resumed.mrr AS mrr_after,
    resumed.invoices AS invoices_after,
    CASE WHEN gap_start = DATE '2026-04-01' THEN 'to_confirm' WHEN gap_end = DATE '2026-04-01' THEN 'lapsed'
        WHEN invoices_after > months_missed THEN 'caught_up' ELSE 'skipped' END AS status
FROM billed paid ASOF LEFT JOIN billed resumed ON paid.customer_id = resumed.customer_id AND paid.month < resumed.month
WHERE paid.mrr > 0 AND months_missed > 0
