WITH observations AS (
    SELECT DISTINCT ON (transaction_id, modified_at) *
    FROM (FROM erp_transactions UNION ALL BY NAME FROM $erp_page_ingest WHERE problem IS NULL)
    ORDER BY pull_id DESC NULLS FIRST, page_no DESC, position DESC
),
compared AS (
    SELECT *, CASE WHEN row_number() OVER past > 1 THEN concat_ws(',',
        if(tran_type IS DISTINCT FROM lag(tran_type) OVER past, 'tran_type', NULL),
        if(tran_date IS DISTINCT FROM lag(tran_date) OVER past, 'tran_date', NULL),
        if(customer_id IS DISTINCT FROM lag(customer_id) OVER past, 'customer_id', NULL),
        if(subsidiary_id IS DISTINCT FROM lag(subsidiary_id) OVER past, 'subsidiary_id', NULL)) END AS changed_fields
    FROM observations WINDOW past AS (PARTITION BY transaction_id ORDER BY modified_at)
)
SELECT transaction_id, (row_number() OVER past)::int AS version_no, tran_type, tran_date, customer_id, subsidiary_id,
    modified_at AS valid_from, lead(modified_at) OVER past AS valid_to, changed_fields
FROM compared WHERE changed_fields IS DISTINCT FROM ''
WINDOW past AS (PARTITION BY transaction_id ORDER BY modified_at)
