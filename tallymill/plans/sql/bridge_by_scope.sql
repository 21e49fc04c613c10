-- The ARR bridge of all customers (is_total) and of each industry, over a full grid of customers and months.
WITH grid AS (
    SELECT
        coalesce(nullif(lower(trim(industry, ' ')), ''), 'unknown') AS industry,
        month,
        date_trunc('month', first_invoice_date) = month AS is_first,
        coalesce(arr, 0) AS c,
        coalesce(lag(arr) OVER (PARTITION BY customer_id ORDER BY month), 0) AS p
    FROM (SELECT customer_id, min(month) AS since FROM $recurring_revenue GROUP BY ALL)
    JOIN $closed_months ON month >= since
    JOIN $first_invoice USING (customer_id)
    JOIN erp_customers USING (customer_id)
    LEFT JOIN $recurring_revenue USING (customer_id, month)
)
SELECT
    grouping(industry) = 1 AS is_total,
    industry,
    month,
    sum(p) AS beginning_arr,
    sum(if(p = 0 AND c > 0 AND is_first, c, 0)) AS new_arr,
    sum(if(p = 0 AND c > 0 AND NOT is_first, c, 0)) AS reactivated_arr,
    sum(if(0 < p AND p < c, c - p, 0)) AS expansion_arr,
    sum(if(0 < c AND c < p, p - c, 0)) AS contraction_arr,
    sum(if(c = 0 AND p > 0, p, 0)) AS churned_arr,
    sum(c) AS ending_arr,
    sum(if(c < 0 OR p < 0, c - p, 0)) AS residual,
    new_arr / nullif(beginning_arr, 0) AS new_pct,
    reactivated_arr / nullif(beginning_arr, 0) AS reactivated_pct,
    expansion_arr / nullif(beginning_arr, 0) AS expansion_pct,
    contraction_arr / nullif(beginning_arr, 0) AS contraction_pct,
    churned_arr / nullif(beginning_arr, 0) AS churned_pct
FROM grid
GROUP BY month, ROLLUP (industry)
