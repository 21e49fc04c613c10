WITH subsidiaries AS (FROM org_units WHERE kind = 'subsidiary'),
lines AS (
    SELECT l.*, list_distinct(flatten(list([l.subsidiary_id, t.subsidiary_id]) OVER (PARTITION BY l.transaction_id)))
        AS parties
    FROM $posted_lines l JOIN erp_transactions t ON t.transaction_id = l.transaction_id
    WHERE regexp_matches(account_name, '(?i)inter-?company|group clearing') AND NOT in_pl AND amount <> 0
        AND least(month, l.tran_date) < DATE '2026-05-01'
),
stated AS (
    SELECT *, if(len(parties) = 2, [party FOR party IN parties IF party <> subsidiary_id][1], NULL) AS named FROM lines
),
mirrored AS (
    SELECT *, list(subsidiary_id) OVER alike AS holders, count(*) OVER alike = 2 AND sum(amount) OVER alike = 0 AS fits
    FROM stated WINDOW alike AS (PARTITION BY named IS NULL, abs(amount), date_trunc('month', tran_date))
),
entries AS (
    SELECT subsidiary_id, amount, month < DATE '2026-05-01' AS in_time,
        coalesce(named, if(fits, [holder FOR holder IN holders IF holder <> subsidiary_id][1], NULL)) AS shown,
        coalesce(shown, nullif(parent_id, subsidiary_id)) AS counterparty_id
    FROM mirrored LEFT JOIN subsidiaries ON unit_id = subsidiary_id
),
sides AS (
    SELECT *, true AS own FROM entries
    UNION ALL
    SELECT counterparty_id, amount, in_time, shown, subsidiary_id, false FROM entries WHERE counterparty_id IS NOT NULL
)
SELECT subsidiary_id, counterparty_id, one.unit_name AS subsidiary_name, other.unit_name AS counterparty_name,
    count(*) FILTER (own AND in_time) AS line_count,
    sum(if(own AND in_time, amount, 0)) AS balance,
    sum(if(own AND in_time AND shown IS NULL AND counterparty_id IS NOT NULL, amount, 0)) AS assumed,
    sum(if(in_time AND NOT own, amount, 0)) AS counterparty_balance,
    sum(if(in_time, 0, amount)) AS posted_later,
    balance + counterparty_balance AS difference,
    CASE WHEN counterparty_id IS NULL THEN 'no_counterparty' WHEN difference = 0 THEN 'agreed'
        WHEN sum(amount) = 0 THEN 'timing' WHEN count(DISTINCT own) FILTER (in_time) < 2 THEN 'one_sided'
        ELSE 'differs' END AS status
FROM sides
LEFT JOIN subsidiaries one ON one.unit_id = subsidiary_id
LEFT JOIN subsidiaries other ON other.unit_id = counterparty_id
GROUP BY 1, 2, 3, 4
