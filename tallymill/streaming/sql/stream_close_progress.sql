SELECT
    subsidiary_id, month, phase, count(*) AS task_count, count(*) FILTER (status = 'complete') AS complete_count,
    count(*) FILTER (status = 'blocked') AS blocked_count, task_count - complete_count AS open_count,
    max(updated_at) AS last_update_at
FROM $current_tasks
GROUP BY subsidiary_id, month, phase
