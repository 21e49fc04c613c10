WITH overrides (account_number, new_section, new_line) AS (VALUES
    ('9000', 'General & Administrative', 'G&A Expenses'),
    ('TEMP', 'General & Administrative', 'G&A Expenses'),
    ('2400', 'Current Liabilities', 'Deferred Revenue'),
    ('4010', 'Revenue', 'Core Plan')
)
SELECT section, line_item, month, sum(earlier) AS amount_before, sum(restated) AS amount_after
FROM (
    SELECT section, line_item, month, amount AS earlier, 0 AS restated FROM $posted_lines
    UNION ALL
    SELECT coalesce(new_section, section), coalesce(new_line, line_item), month, 0, amount
    FROM $posted_lines LEFT JOIN overrides USING (account_number)
)
GROUP BY ALL
