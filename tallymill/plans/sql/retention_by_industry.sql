WITH base AS (
    SELECT
        coalesce(nullif(lower(trim(industry, ' ')), ''), 'unknown') AS industry,
        customer_id,
        sum(if(month = '2025-04-01', arr, 0)) AS p,
        sum(if(month = '2026-04-01', arr, 0)) AS c
    FROM $recurring_revenue JOIN erp_customers USING (customer_id)
    GROUP BY ALL
)
SELECT
    industry,
    count(*) AS customers,
    count(*) FILTER (c = 0) AS churned_customers,
    sum(p) AS beginning_arr,
    sum(if(c > p, c - p, 0)) AS expansion_arr,
    sum(if(0 < c AND c < p, p - c, 0)) AS contraction_arr,
    sum(if(c = 0, p, 0)) AS churned_arr,
    1 - (contraction_arr + churned_arr) / beginning_arr AS grr,
    grr + expansion_arr / beginning_arr AS nrr
FROM base WHERE p > 0
GROUP BY industry
