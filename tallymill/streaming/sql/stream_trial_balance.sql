SELECT
    subsidiary_id, account_id, month, count(*) AS line_count,
    sum(greatest(amount, 0)) AS debits, -sum(least(amount, 0)) AS credits, sum(amount) AS balance
FROM $posted_lines
GROUP BY ALL HAVING balance <> 0
