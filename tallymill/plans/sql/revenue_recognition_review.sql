WITH billing AS (
    SELECT transaction_id, date_trunc('month', tran_date)::date AS dated_in
    FROM erp_transactions JOIN erp_customers USING (customer_id) WHERE tran_type = 'CustInvc'
),
earned AS (
    SELECT month AS posted_in, dated_in, tran_type, -amount AS revenue
    FROM $posted_lines LEFT JOIN billing USING (transaction_id) WHERE code BETWEEN 4000 AND 4099
),
months AS (
    SELECT month, (SELECT coalesce(sum(mrr), 0) FROM $recurring_revenue r WHERE r.month = m.month) AS mrr
    FROM (SELECT dated_in AS month FROM billing UNION SELECT posted_in FROM earned) m
)
SELECT
    month,
    mrr,
    12 * mrr AS arr,
    sum(if(dated_in = month, revenue, 0)) - mrr AS posting_gap,
    sum(if(dated_in = month AND posted_in <> month, revenue, 0)) AS moved_out,
    sum(if(posted_in = month AND dated_in <> month, revenue, 0)) AS moved_in,
    sum(if(tran_type = 'CustInvc' AND dated_in IS NULL, revenue, 0)) AS other_invoices,
    sum(if(tran_type = 'CustCred', revenue, 0)) AS credit_notes,
    sum(if(tran_type NOT IN ('CustInvc', 'CustCred'), revenue, 0)) AS other_entries,
    sum(if(posted_in = month, revenue, 0)) AS recognized
FROM months LEFT JOIN earned ON month = posted_in OR month = dated_in
GROUP BY 1, 2
