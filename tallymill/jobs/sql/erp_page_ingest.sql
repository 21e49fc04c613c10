WITH standing AS (
    SELECT DISTINCT ON (pull_id, page_no) * FROM $good_pages WHERE object_type = 'transaction' ORDER BY response_id DESC
),
items AS (
    SELECT
        pull_id,
        page_no,
        (place - 1)::int AS position,
        read_id(item ->> 'transaction_id') AS transaction_id,
        item ->> 'tran_type' AS tran_type,
        CASE WHEN regexp_full_match(item ->> 'tran_date', '\d{4}-\d\d-\d\d')
            THEN try_cast(item ->> 'tran_date' AS date) END AS tran_date,
        read_id(item ->> 'customer_id') AS customer_id,
        read_id(item ->> 'subsidiary_id') AS subsidiary_id,
        read_time(item ->> 'modified_at') AS modified_at
    FROM (SELECT pull_id, page_no, unnest(entries) AS item, generate_subscripts(entries, 1) AS place FROM standing)
)
SELECT
    *,
    CASE
        WHEN transaction_id IS NULL THEN 'transaction_id' WHEN tran_type IS NULL THEN 'tran_type'
        WHEN tran_date IS NULL THEN 'tran_date' WHEN modified_at IS NULL THEN 'modified_at'
    END AS problem
FROM items
