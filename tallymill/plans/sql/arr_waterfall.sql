WITH billed AS (
    SELECT *, dense_rank() OVER (ORDER BY month) AS n FROM $customer_revenue
    WHERE month BETWEEN '2025-05-01' AND '2026-04-01'
),
pairs AS (
    SELECT coalesce(a.n, b.n + 1) AS n, 12 * coalesce(a.revenue, 0) AS c, 12 * coalesce(b.revenue, 0) AS p
    FROM billed a FULL JOIN billed b ON a.customer_id = b.customer_id AND a.n = b.n + 1
),
months AS (
    SELECT
        month,
        sum(p) AS beginning_arr,
        sum(if(p = 0 AND c > 0, c, 0)) AS new_arr,
        sum(if(0 < p AND p < c, c - p, 0)) AS expansion_arr,
        sum(if(0 < c AND c < p, p - c, 0)) AS contraction_arr,
        sum(if(c = 0 AND p > 0, p, 0)) AS churned_arr,
        sum(if(c < 0 OR p < 0, c - p, 0)) AS unclassified_arr,
        sum(c) AS ending_arr
    FROM pairs JOIN (SELECT DISTINCT n, month FROM billed) USING (n)
    GROUP BY month
)
SELECT * FROM months
UNION ALL
SELECT
    NULL, first(beginning_arr ORDER BY month), sum(new_arr), sum(expansion_arr), sum(contraction_arr), sum(churned_arr),
    sum(unclassified_arr), last(ending_arr ORDER BY month)
FROM months
HAVING count(*) > 0
