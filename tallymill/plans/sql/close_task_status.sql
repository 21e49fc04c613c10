WITH rules AS (
    SELECT 'EOM' AS rule, 0 AS steps
    UNION ALL SELECT 'EOM-' || n, -n FROM range(1, 100) AS numbers (n)
    UNION ALL SELECT 'BD+' || n, n FROM range(1, 100) AS numbers (n)
),
month_ends AS (SELECT date_trunc('month', day)::date AS month, max(number) AS last_number FROM $business_days
    GROUP BY ALL)
SELECT
    task_id, subsidiary_id, month, phase, task_name, status,
    status IS DISTINCT FROM 'complete' AS is_open,
    day AS due_date,
    CASE
        WHEN status = 'blocked' OR (is_open AND day < '2026-05-05') THEN 'Red'
        WHEN is_open AND day IN ('2026-05-05', '2026-05-06') THEN 'Amber'
        ELSE 'Green'
    END AS rag
FROM $current_tasks
JOIN month_ends USING (month)
LEFT JOIN rules ON rule = regexp_replace(upper(replace(due_rule, ' ', '')), '([+-])0+', '\1')
LEFT JOIN $business_days ON number = last_number + steps
