-- Each close task's latest update.
SELECT * REPLACE (lower(trim(status, ' ')) AS status), date_trunc('month', close_month)::date AS month
FROM close_task_log
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY updated_at DESC, update_id DESC) = 1
