-- A row of nulls is added to each table and taken off the counts again, so that an empty table keeps its columns.
WITH cells AS (
    SELECT 'erp_transactions' AS table_name, *
    FROM (SELECT COLUMNS(*)::varchar FROM erp_transactions UNION ALL BY NAME SELECT NULL AS transaction_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transaction_lines', *
    FROM (SELECT COLUMNS(*)::varchar FROM transaction_lines UNION ALL BY NAME SELECT NULL AS transaction_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ledger_lines', *
    FROM (SELECT COLUMNS(*)::varchar FROM ledger_lines UNION ALL BY NAME SELECT NULL AS transaction_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_customers', *
    FROM (SELECT COLUMNS(*)::varchar FROM erp_customers UNION ALL BY NAME SELECT NULL AS customer_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(*) - 1 AS row_count,
    row_count - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(*) FILTER (trim(cell, ' ') <> '') AS populated_count,
    null_count / nullif(row_count, 0) AS null_share,
    2 * null_count > row_count AS is_flagged
FROM cells
GROUP BY table_name, column_name
