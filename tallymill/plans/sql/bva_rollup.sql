WITH lines AS (FROM $actual_and_budget_lines WHERE month BETWEEN '2026-01-01' AND '2026-04-01')
SELECT
    level, department_id, section, line_item,
    sum(booked) AS actual, sum(planned) AS budget, actual - budget AS variance,
    variance / nullif(budget, 0) AS variance_pct
FROM (
    SELECT 'department_line' AS level, department_id, section, line_item, booked, planned FROM lines
    UNION ALL SELECT 'department', department_id, NULL, NULL, booked, planned FROM lines
    UNION ALL SELECT 'line', NULL, section, line_item, booked, planned FROM lines
    UNION ALL SELECT 'section', NULL, section, NULL, booked, planned FROM lines
    UNION ALL SELECT 'total', NULL, NULL, NULL, booked, planned FROM lines
)
GROUP BY 1, 2, 3, 4
