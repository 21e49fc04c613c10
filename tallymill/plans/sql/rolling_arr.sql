WITH spans AS (
    SELECT
        m.month,
        count(*)::int AS months_covered,
        first(b.beginning_arr ORDER BY b.month) AS beginning_arr,
        sum(b.new_arr) AS new_arr,
        sum(b.reactivated_arr) AS reactivated_arr,
        sum(b.expansion_arr) AS expansion_arr,
        sum(b.contraction_arr) AS contraction_arr,
        sum(b.churned_arr) AS churned_arr,
        m.ending_arr
    FROM $arr_bridge m JOIN $arr_bridge b ON datediff('month', b.month, m.month) BETWEEN 0 AND 11
    GROUP BY ALL
),
changes AS (
    SELECT (p.month + INTERVAL 1 YEAR)::date AS month, coalesce(c.arr, 0) - p.arr AS change
    FROM $recurring_revenue p
    LEFT JOIN $recurring_revenue c ON c.customer_id = p.customer_id AND c.month = p.month + INTERVAL 1 YEAR
    WHERE p.arr > 0 AND coalesce(c.arr, 0) >= 0
)
SELECT
    spans.*,
    (beginning_arr + coalesce(falls, 0)) / nullif(beginning_arr, 0) AS grr,
    (beginning_arr + coalesce(net, 0)) / nullif(beginning_arr, 0) AS nrr
FROM spans LEFT JOIN (SELECT month, sum(least(change, 0)) AS falls, sum(change) AS net FROM changes
    GROUP BY month) USING (month)
