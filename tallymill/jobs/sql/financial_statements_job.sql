WITH posted AS (FROM $posted_lines WHERE month BETWEEN '2026-01-01' AND '2026-04-01'),
lines AS (
    SELECT
        if(in_pl, 'PL', 'BS') AS statement, 'line' AS level, section, line_item, m.month,
        sum(if(p.month = m.month, if(section = 'Revenue', -amount, amount), 0)) AS amount
    FROM posted p, (SELECT DISTINCT month FROM posted) m
    WHERE section <> 'Unmapped'
    GROUP BY ALL
),
pl AS (FROM lines WHERE statement = 'PL')
SELECT * FROM lines
UNION ALL SELECT 'PL', 'section', section, NULL, month, sum(amount) FROM pl GROUP BY section, month
UNION ALL SELECT 'PL', 'line_total', section, line_item, NULL, sum(amount) FROM pl GROUP BY section, line_item
UNION ALL SELECT 'PL', 'section_total', section, NULL, NULL, sum(amount) FROM pl GROUP BY section
