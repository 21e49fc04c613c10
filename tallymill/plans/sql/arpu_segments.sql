WITH memberships AS (
    SELECT
        arr,
        unnest(['all', 'industry', 'arr_band', 'cohort']) AS dimension,
        unnest([
            'all',
            coalesce(nullif(lower(trim(industry, ' ')), ''), 'unknown'),
            CASE WHEN arr >= 25000 THEN 'large' WHEN arr >= 5000 THEN 'medium' ELSE 'small' END,
            year(first_invoice_date) || '-Q' || quarter(first_invoice_date)
        ]) AS segment
    FROM $recurring_revenue JOIN erp_customers USING (customer_id) JOIN $first_invoice USING (customer_id)
    WHERE month = '2026-04-01' AND arr > 0
)
SELECT dimension, segment, count(*) AS active_customers, sum(arr) AS ending_arr, avg(arr) AS arpu FROM memberships
GROUP BY ALL
