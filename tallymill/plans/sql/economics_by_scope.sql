-- Unit economics per period, for the whole company (is_total) and for each subsidiary.
WITH periods (period, first_month, last_month) AS (VALUES
    ('TTM', DATE '2025-05-01', DATE '2026-04-01'),
    ('prior TTM', DATE '2024-05-01', DATE '2025-04-01'),
    ('2026-Q1', DATE '2026-01-01', DATE '2026-03-01')
),
facts AS (
    SELECT period FROM periods
    UNION ALL BY NAME
    SELECT period, subsidiary_id, customer_id, sum(if(month < first_month, arr, 0)) AS p,
        sum(if(month = last_month, arr, 0)) AS c
    FROM $recurring_revenue JOIN erp_customers USING (customer_id)
    JOIN periods ON month IN (first_month - INTERVAL 1 MONTH, last_month)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT period, subsidiary_id, revenue, gross_margin
    FROM $income_statement JOIN periods ON month BETWEEN first_month AND last_month
    UNION ALL BY NAME
    SELECT period, subsidiary_id, amount AS selling
    FROM $sales_spend_lines JOIN periods ON month BETWEEN first_month AND last_month
    UNION ALL BY NAME
    SELECT period, subsidiary_id, amount AS implementing
    FROM $posted_lines JOIN periods ON month BETWEEN first_month AND last_month
    WHERE code BETWEEN 5000 AND 6999 AND account_name ILIKE '%implementation%'
)
SELECT
    grouping(subsidiary_id) = 1 AS is_total,
    subsidiary_id,
    period,
    coalesce(sum(p), 0) AS beginning_arr,
    coalesce(sum(c), 0) AS ending_arr,
    count(*) FILTER (p = 0 AND c > 0) AS new_customers,
    count(*) FILTER (c > 0) AS active_customers,
    sum(if(0 <= c AND c < p, p - c, 0)) / nullif(beginning_arr, 0) AS churn_rate,
    1 - churn_rate AS grr,
    grr + sum(if(0 < p AND p < c, c - p, 0)) / nullif(beginning_arr, 0) AS nrr,
    sum(gross_margin) / nullif(sum(revenue), 0) AS gross_margin_pct,
    abs(coalesce(sum(selling), 0)) AS spend,
    coalesce(sum(implementing), 0) AS implementation_spend,
    (ending_arr - beginning_arr) / nullif(spend, 0) AS magic_number,
    sum(if(0 <= p AND p < c, c - p, 0)) * gross_margin_pct / nullif(churn_rate, 0) AS ltv,
    (spend + implementation_spend) / nullif(new_customers, 0) AS cac,
    ltv / nullif(cac, 0) AS ltv_cac,
    cac / nullif(gross_margin_pct * ending_arr / nullif(active_customers, 0) / 12, 0) AS payback_months
FROM facts
GROUP BY GROUPING SETS ((period), (period, subsidiary_id))
