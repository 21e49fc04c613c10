WITH moved AS (
    SELECT
        subsidiary_id,
        if(in_pl, 'Equity', section) AS section,
        if(in_pl, 'Cumulative Net Income', line_item) AS line_item,
        month,
        sum(if(code < 2000, amount, -amount)) AS amount
    FROM $posted_lines WHERE section <> 'Unmapped' GROUP BY ALL
)
SELECT subsidiary_id, section, line_item, c.month, sum(if(m.month = c.month, amount, 0)) AS movement,
    sum(amount) AS balance
FROM moved m JOIN $closed_months c ON c.month >= m.month
GROUP BY ALL
