SELECT
    account_id, account_number, account_name,
    count(*) AS line_count, count(DISTINCT month) AS month_count, min(month) AS first_month, max(month) AS last_month,
    sum(amount) AS net_amount, sum(abs(amount)) AS gross_amount
FROM $posted_lines
WHERE section = 'Unmapped'
GROUP BY ALL
