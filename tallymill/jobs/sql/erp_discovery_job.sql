WITH entries AS (
    SELECT 'account' AS dataset, account_id::varchar AS entry, account_name AS name, account_number, account_type,
        parent_id, is_inactive
    FROM gl_accounts
    UNION ALL BY NAME
    SELECT kind AS dataset, unit_id::varchar AS entry, unit_name AS name, parent_id, is_inactive, country
    FROM org_units WHERE kind IN ('department', 'class', 'subsidiary', 'location')
    UNION ALL BY NAME
    SELECT 'transaction_type' AS dataset, tran_type AS entry, count(*) AS record_count,
        min(tran_date) AS earliest_date, max(tran_date) AS latest_date
    FROM erp_transactions GROUP BY tran_type
)
SELECT * REPLACE (CASE is_inactive WHEN 'T' THEN true WHEN 'F' THEN false END AS is_inactive) FROM entries
UNION ALL BY NAME
SELECT 'summary' AS dataset, part AS entry, (SELECT count(*) FROM entries e WHERE e.dataset = part) AS record_count
FROM unnest(['account', 'department', 'class', 'subsidiary', 'location', 'transaction_type']) AS parts (part)
