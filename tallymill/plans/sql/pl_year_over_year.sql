WITH monthly AS (
    SELECT department_id, section, month, sum(if(section = 'Revenue', -amount, amount)) AS amount
    FROM $posted_lines WHERE in_pl GROUP BY ALL
),
filled AS (
    SELECT
        department_id, section, c.month,
        sum(if(m.month = c.month, m.amount, 0)) AS amount,
        sum(if(year(m.month) = year(c.month), m.amount, 0)) AS ytd_amount
    FROM monthly m JOIN $closed_months c ON c.month >= m.month
    GROUP BY ALL
)
SELECT
    c.*,
    p.amount AS prior_amount,
    p.ytd_amount AS prior_ytd_amount,
    c.amount - p.amount AS change,
    change / nullif(abs(p.amount), 0) AS change_pct,
    CASE sign(if(c.section = 'Revenue', change, -change)) WHEN 1 THEN 'improved' WHEN -1 THEN 'declined' WHEN 0
        THEN 'flat' END AS trend
FROM filled c
LEFT JOIN filled p
    ON p.department_id IS NOT DISTINCT FROM c.department_id
    AND p.section = c.section AND p.month = c.month - INTERVAL 1 YEAR
