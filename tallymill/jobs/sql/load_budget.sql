WITH cells AS (
    SELECT *, unnest([m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12]) AS cell, unnest(range(1, 13)) AS n
    FROM budget_lines WHERE fiscal_year BETWEEN 1900 AND 2999
)
SELECT
    account_number, department_id, make_date(fiscal_year, n, 1) AS month, min(account_name) AS account_name,
    coalesce(sum(value), 0) AS amount, count(*) FILTER (value IS NULL AND trim(cell, ' ') <> '') AS bad_cells
FROM (SELECT *, read_money(cell) AS value FROM cells)
GROUP BY ALL
