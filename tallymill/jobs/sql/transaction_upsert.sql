WITH versions AS (
    SELECT *, true AS stored FROM erp_transactions
    UNION ALL BY NAME
    SELECT *, false AS stored FROM $erp_page_ingest WHERE problem IS NULL
)
SELECT
    transaction_id, tran_type, tran_date, customer_id, subsidiary_id, modified_at,
    CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY transaction_id)
        THEN 'updated' ELSE 'inserted' END AS action
FROM versions
QUALIFY row_number() OVER (PARTITION BY transaction_id
    ORDER BY modified_at DESC, stored DESC, pull_id DESC, page_no DESC, position DESC) = 1
