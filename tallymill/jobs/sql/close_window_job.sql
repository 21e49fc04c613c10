SELECT account_number, account_name, account_type, sum(amount) AS balance
FROM $posted_lines WHERE month = '2026-04-01'
GROUP BY ALL HAVING balance <> 0
