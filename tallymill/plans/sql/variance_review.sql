SELECT
    month,
    account_number,
    sum(booked) AS actual,
    sum(planned) AS budget,
    actual - budget AS variance,
    variance / budget AS variance_pct,
    CASE
        WHEN abs(variance) > 5000 AND 10 * abs(variance) > abs(budget) THEN 'material'
        WHEN abs(variance) > 2500 AND 20 * abs(variance) > abs(budget) THEN 'significant'
    END AS severity,
    variance < 0 AS is_favorable,
    concat(
        line_item, ' is ', abs(variance), if(variance_pct > 0, ' over', ' under'), ' budget (', abs(budget), '): ',
        if(is_favorable, 'favorable', 'unfavorable')
    ) AS comment
FROM $actual_and_budget_lines
WHERE month <= '2026-04-01'
GROUP BY month, account_number, line_item
HAVING budget <> 0 AND severity IS NOT NULL
