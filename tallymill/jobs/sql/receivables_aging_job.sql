WITH documents AS (
    SELECT
        customer_id, tran_date, transaction_id, DATE '2026-04-30' - tran_date AS age,
        coalesce(sum(if(tran_type = 'CustInvc', amount, -amount)), 0) AS value
    FROM erp_transactions JOIN transaction_lines USING (transaction_id)
    WHERE is_mainline = 'T' AND tran_type IN ('CustInvc', 'CustPymt', 'CustCred') AND tran_date <= '2026-04-30'
        AND customer_id IS NOT NULL
    GROUP BY ALL
),
settled AS (
    SELECT *, greatest(0, least(value,
        sum(greatest(value, 0)) OVER (PARTITION BY customer_id ORDER BY tran_date, transaction_id)
        + sum(least(value, 0)) OVER (PARTITION BY customer_id))) AS unsettled
    FROM documents
)
SELECT
    customer_id,
    customer_name,
    sum(value) AS balance,
    sum(if(age <= 30, unsettled, 0)) AS days_0_30,
    sum(if(age BETWEEN 31 AND 60, unsettled, 0)) AS days_31_60,
    sum(if(age BETWEEN 61 AND 90, unsettled, 0)) AS days_61_90,
    sum(if(age > 90, unsettled, 0)) AS days_over_90,
    sum(unsettled) - balance AS unapplied,
    min(tran_date) FILTER (unsettled > 0) AS oldest_open_date
FROM settled LEFT JOIN erp_customers USING (customer_id)
GROUP BY 1, 2
HAVING balance <> 0
