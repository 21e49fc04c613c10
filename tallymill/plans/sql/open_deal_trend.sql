WITH states AS (
    SELECT * FROM $closed_months JOIN $typed_pulls ON timezone('UTC', pulled_at) < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, deal_id ORDER BY pulled_at DESC) = 1
),
months AS (
    SELECT
        month, count(*) FILTER (is_open) AS open_count, sum(if(is_open, amount, 0)) AS open_amount,
        sum(if(is_open, amount * probability / 100, 0)) AS weighted_amount
    FROM states GROUP BY month
)
SELECT
    *,
    open_amount - lag(open_amount) OVER (ORDER BY month) AS amount_change,
    amount_change / nullif(abs(lag(open_amount) OVER (ORDER BY month)), 0) AS change_pct
FROM months
