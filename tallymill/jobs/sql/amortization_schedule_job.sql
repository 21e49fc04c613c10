WITH lines AS (
    SELECT subsidiary_id, month AS posted_in, amount, if(code < 1300, 'prepaid', 'fixed_asset') AS kind,
        if(code < 1300, 12, 36) AS life
    FROM $posted_lines
    WHERE code // 100 = 12 AND amount <> 0 OR code // 100 = 15 AND amount > 0 OR code // 100 = 16 AND amount < 0
),
aged AS (
    SELECT *, (greatest(amount, 0) * 100)::hugeint AS cents,
        (2 * cents * least(age, life) + life) // (2 * life) * 0.01 AS charged,
        (2 * cents * least(greatest(age - 1, 0), life) + life) // (2 * life) * 0.01 AS charged_before
    FROM (SELECT *, unnest(range(date_diff('month', posted_in, DATE '2026-05-01'))) AS age FROM lines)
)
SELECT subsidiary_id, kind, (posted_in + to_months(age::int))::date AS month,
    sum(if(age = 0, greatest(amount, 0), 0)) AS additions, sum(charged - charged_before) AS scheduled,
    sum(if(age = 0, greatest(-amount, 0), 0)) AS booked, scheduled - booked AS difference,
    sum(greatest(amount, 0) - charged) AS remaining
FROM aged
GROUP BY 1, 2, 3
