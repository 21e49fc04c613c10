WITH locks AS (
    SELECT (date_trunc('month', day) - INTERVAL 1 MONTH)::date AS month, list(day ORDER BY day)[3] AS lock_day
    FROM $business_days GROUP BY ALL
)
SELECT
    transaction_id, month AS posted_month, tran_type, tran_date, created_at,
    CASE
        WHEN month <> date_trunc('month', tran_date) THEN 'shifted'
        WHEN timezone('UTC', created_at)::date > lock_day THEN 'backdated'
    END AS finding,
    sum(if(amount > 0, amount, 0)) AS debits
FROM $posted_lines JOIN locks USING (month)
WHERE finding IS NOT NULL
GROUP BY ALL
