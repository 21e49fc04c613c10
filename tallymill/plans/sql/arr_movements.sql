WITH grid AS (
    SELECT customer_id, month, revenue, lag(revenue) OVER (PARTITION BY customer_id ORDER BY month) AS earlier
    FROM (SELECT DISTINCT customer_id FROM $customer_revenue)
    JOIN (SELECT DISTINCT month FROM $customer_revenue) ON true
    LEFT JOIN $customer_revenue USING (customer_id, month)
)
SELECT
    customer_id,
    month,
    12 * coalesce(earlier, 0) AS previous_arr,
    12 * coalesce(revenue, 0) AS current_arr,
    current_arr - previous_arr AS change,
    CASE
        WHEN least(previous_arr, current_arr) < 0 THEN 'unclassified'
        WHEN change = 0 THEN 'flat'
        WHEN previous_arr = 0 THEN 'new'
        WHEN current_arr = 0 THEN 'churn'
        WHEN change > 0 THEN 'expansion'
        ELSE 'contraction'
    END AS movement
FROM grid
WHERE coalesce(revenue, earlier) IS NOT NULL
