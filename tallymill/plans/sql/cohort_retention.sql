WITH starts AS (
    SELECT customer_id, min(month) AS start, first(arr ORDER BY month) AS first_arr,
        date_trunc('quarter', start)::date AS cohort
    FROM $recurring_revenue WHERE arr > 0 AND month <= '2026-04-01'
    GROUP BY customer_id
),
ages AS (
    SELECT *, unnest(generate_series(0, last_age))::int AS age
    FROM (SELECT *, datediff('month', max(start) OVER (PARTITION BY cohort), DATE '2026-04-01') AS last_age FROM starts)
)
SELECT
    cohort,
    age,
    count(*) AS cohort_size,
    sum(first_arr) AS starting_arr,
    count(*) FILTER (r.arr > 0) AS active_customers,
    coalesce(sum(r.arr), 0) AS arr,
    active_customers / cohort_size AS customer_retention,
    coalesce(sum(r.arr), 0) / starting_arr AS dollar_retention
FROM ages a LEFT JOIN $recurring_revenue r ON r.customer_id = a.customer_id AND r.month = start + to_months(age)
GROUP BY cohort, age
