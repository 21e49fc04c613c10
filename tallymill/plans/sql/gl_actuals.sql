SELECT account_number, account_name, account_type, period_name, period_start, code, section, line_item,
    sum(amount) AS amount
FROM $posted_lines
GROUP BY ALL
