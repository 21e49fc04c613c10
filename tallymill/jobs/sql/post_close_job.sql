WITH booked AS (SELECT account_number, min(account_name) AS name, sum(balance) AS amount FROM $close_window_job
    GROUP BY ALL),
planned AS (SELECT account_number, min(account_name) AS name, sum(amount) AS amount FROM $load_budget
    WHERE month = '2026-04-01' GROUP BY ALL),
compared AS (
    SELECT
        coalesce(a.account_number, b.account_number) AS account_number,
        coalesce(a.name, b.name) AS account_name,
        coalesce(a.amount, 0) AS actual,
        if(EXISTS (FROM planned), coalesce(b.amount, 0), NULL) AS budget
    FROM booked a FULL JOIN planned b ON a.account_number IS NOT DISTINCT FROM b.account_number
    WHERE EXISTS (FROM booked)
)
SELECT
    *,
    actual - budget AS variance,
    if(budget = 0, 0, variance / budget) AS variance_pct,
    CASE WHEN budget <> 0 AND 10 * abs(variance) > abs(budget) AND abs(variance) > 5000
        THEN if(variance > 0, 'OVER', 'UNDER') END AS flag
FROM compared
