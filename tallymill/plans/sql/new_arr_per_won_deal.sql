WITH won AS (FROM $current_deals WHERE is_won AND closed_at IS NOT NULL),
links AS (
    SELECT DISTINCT ON (f.customer_id) deal_id, arr
    FROM $first_invoice f
    JOIN $recurring_revenue r ON r.customer_id = f.customer_id AND r.month = date_trunc('month', first_invoice_date)
    JOIN won ON won.customer_id = f.customer_id AND close_date <= first_invoice_date
    WHERE arr > 0
    ORDER BY closed_at DESC, deal_id DESC
),
spans AS (
    SELECT 'quarter' AS span, date_trunc('quarter', close_date)::date AS period_start, 3 AS months FROM won
    UNION SELECT 'TTM', DATE '2025-05-01', 12
)
SELECT
    span, period_start, count(deal_id) AS won_count, count(arr) AS linked_count, coalesce(sum(arr), 0) AS new_arr,
    new_arr / nullif(won_count, 0) AS avg_deal_size
FROM spans
LEFT JOIN won ON close_date >= period_start AND close_date < period_start + to_months(months)
LEFT JOIN links USING (deal_id)
GROUP BY 1, 2
