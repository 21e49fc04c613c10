SELECT
    subsidiary_id,
    c.month,
    sum(if(code BETWEEN 1000 AND 1899, amount, 0)) AS assets,
    -sum(if(code BETWEEN 2000 AND 2399 OR code BETWEEN 2500 AND 2699, amount, 0)) AS liabilities,
    -sum(if(code >= 3000 AND section <> 'Unmapped', amount, 0)) AS equity,
    assets - liabilities - equity AS difference,
    difference = 0 AS is_balanced,
    sum(if(section = 'Unmapped', amount, 0)) AS unmapped,
    sum(amount) AS unexplained
FROM (SELECT subsidiary_id, month, code, section, sum(amount) AS amount FROM $posted_lines GROUP BY ALL) m
JOIN $closed_months c ON c.month >= m.month
GROUP BY subsidiary_id, c.month
