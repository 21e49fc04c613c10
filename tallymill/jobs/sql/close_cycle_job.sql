SELECT 'checklist' AS deliverable, 'close' AS phase, count(*) AS row_count, NULL::decimal(38, 2) AS control_total
FROM $close_task_status WHERE month = '2026-04-01'
UNION ALL SELECT 'trial_balance', 'close', count(*), coalesce(sum(abs(balance)), 0) FROM $close_window_job
UNION ALL SELECT 'bva', 'post-close', count(*), coalesce(sum(abs(actual)), 0) FROM $post_close_job
UNION ALL SELECT 'flash', 'post-close', count(*), NULL FROM $finance_flash
UNION ALL SELECT 'deal_snapshot', 'reforecast', count(*), coalesce(sum(abs(amount)), 0) FROM $deal_aging
UNION ALL SELECT 'reforecast', 'reforecast', count(*), coalesce(sum(abs(budget_revenue)), 0) FROM $reforecast_job
