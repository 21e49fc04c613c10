SELECT
    account_id,
    month,
    sum(if(created_at < TIMESTAMPTZ '2026-04-04 00:00:00Z', amount, 0)) AS amount_before,
    sum(amount) AS amount_after,
    count(*) FILTER (created_at >= TIMESTAMPTZ '2026-04-04 00:00:00Z') AS late_lines,
    sum(late_lines) OVER (PARTITION BY month) > 0 AS month_replaced
FROM $posted_lines
GROUP BY account_id, month
