WITH quarters AS (
    SELECT
        c.month AS quarter,
        (SELECT coalesce(sum(arr), 0) FROM $recurring_revenue r
            WHERE r.month = c.month + INTERVAL 2 MONTH) AS ending_arr,
        (SELECT abs(coalesce(sum(net_amount), 0)) FROM $sm_spend s
            WHERE date_trunc('quarter', s.month) = c.month) AS spend
    FROM $closed_months c
    WHERE month(c.month) % 3 = 1 AND c.month <= '2026-01-01' AND c.month >= (
        SELECT date_trunc('quarter', min(month))
        FROM (SELECT month FROM $recurring_revenue WHERE month(month) % 3 = 0 UNION SELECT month FROM $sm_spend)
    )
)
SELECT
    q.quarter,
    q.ending_arr,
    q.ending_arr - p.ending_arr AS net_new_arr,
    q.spend,
    p.spend AS prior_spend,
    net_new_arr / nullif(q.spend, 0) AS magic_number,
    net_new_arr / nullif(p.spend, 0) AS lagged_magic_number
FROM quarters q LEFT JOIN quarters p ON p.quarter = q.quarter - INTERVAL 3 MONTH
