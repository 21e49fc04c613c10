WITH updates AS (SELECT task_id, update_id, updated_at, lower(trim(status, ' ')) AS said FROM close_task_log),
tasks AS (
    SELECT
        *,
        (SELECT min(updated_at) FROM updates u
            WHERE u.task_id = s.task_id AND said IN ('in progress', 'blocked', 'complete')) AS first_work,
        (SELECT min(updated_at) FROM updates u WHERE u.task_id = s.task_id AND said = 'complete' AND NOT EXISTS (
            FROM updates later WHERE later.task_id = u.task_id AND later.said IS DISTINCT FROM 'complete'
                AND (later.updated_at, later.update_id) > (u.updated_at, u.update_id)
        )) AS completed_at
    FROM $close_task_status s
)
SELECT
    subsidiary_id,
    month,
    phase,
    count(*) AS task_count,
    min(first_work) AS started_at,
    max(tasks.due_date) AS due_date,
    CASE WHEN bool_and(NOT is_open) THEN max(completed_at) END AS ended_at,
    count(*) FILTER (if(is_open, DATE '2026-05-05', timezone('UTC', completed_at)::date) > tasks.due_date) AS late_count
FROM tasks
GROUP BY 1, 2, 3
