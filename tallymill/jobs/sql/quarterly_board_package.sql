WITH quarters AS (
    SELECT month AS quarter, (month + INTERVAL 2 MONTH)::date AS third
    FROM $closed_months
    WHERE month(month) % 3 = 1 AND month BETWEEN (SELECT date_trunc('quarter', min(month))
        FROM $income_statement) AND '2026-01-01'
),
figures AS (
    SELECT
        quarter,
        (SELECT coalesce(sum(i.revenue), 0) FROM $income_statement i WHERE month BETWEEN quarter AND third) AS revenue,
        (SELECT sum(gross_margin) / nullif(sum(i.revenue), 0) FROM $income_statement i
            WHERE month BETWEEN quarter AND third) AS gross_margin_pct,
        (SELECT coalesce(sum(e.ebitda), 0) FROM $ebitda e WHERE month BETWEEN quarter AND third) AS ebitda,
        (SELECT coalesce(sum(e.net_income), 0) FROM $ebitda e WHERE month BETWEEN quarter AND third) AS net_income,
        (SELECT coalesce(sum(amount), 0) FROM $posted_lines
            WHERE code BETWEEN 1000 AND 1099 AND month <= third) AS cash_balance,
        (SELECT coalesce(sum(arr), 0) FROM $recurring_revenue WHERE month = third) AS ending_arr,
        (SELECT coalesce(sum(amount), 0) FROM $current_deals
            WHERE is_won AND date_trunc('quarter', close_date) = quarter) AS won_amount,
        (SELECT avg(is_won::int) FROM $current_deals
            WHERE (is_won OR is_lost) AND date_trunc('quarter', close_date) = quarter) AS win_rate
    FROM quarters
)
SELECT
    q.*,
    (q.revenue - p.revenue) / nullif(abs(p.revenue), 0) AS revenue_growth,
    (q.ending_arr - p.ending_arr) / nullif(abs(p.ending_arr), 0) AS arr_growth
FROM figures q LEFT JOIN figures p ON p.quarter = q.quarter - INTERVAL 3 MONTH
