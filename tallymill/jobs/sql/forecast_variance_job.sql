WITH cutoffs AS (SELECT month AS cutoff FROM $closed_months WHERE month BETWEEN '2025-12-01' AND '2026-03-01'),
starts AS (
    SELECT cutoff, subsidiary_id, max(month) AS start, last(revenue ORDER BY month) AS base
    FROM cutoffs JOIN $income_statement ON month <= cutoff GROUP BY ALL
),
projected AS (
    SELECT
        cutoff, subsidiary_id, (start + to_months(k))::date AS month, base * pow(1.2, k / 12) AS r,
        [r, 0.7 * r, 0.4 * r, 0.2 * r, 0.15 * r, -0.05 * r, greatest(-0.0125 * r, 0), least(-0.05 * r, -0.0375 * r)] AS figures
    FROM starts, range(1, 13) AS ahead (k)
),
booked AS (
    SELECT cutoff, subsidiary_id, month,
        [revenue, gross_margin, sales_marketing, research, general_admin, ebit, tax, net_income] AS figures
    FROM cutoffs, $income_statement
),
lines (n, line, good) AS (
    VALUES (1, 'revenue', 1), (2, 'gross_margin', 1), (3, 'sales_marketing', -1), (4, 'research', -1),
        (5, 'general_admin', -1), (6, 'ebit', 1), (7, 'tax', -1), (8, 'net_income', 1)
),
both_sides AS (
    SELECT
        coalesce(b.cutoff, p.cutoff) AS cutoff, coalesce(b.subsidiary_id, p.subsidiary_id) AS subsidiary_id,
        coalesce(b.month, p.month) AS month, b.figures AS actuals, p.figures AS forecasts
    FROM booked b FULL JOIN projected p
        ON b.cutoff = p.cutoff AND b.month = p.month AND b.subsidiary_id IS NOT DISTINCT FROM p.subsidiary_id
)
SELECT
    cutoff, subsidiary_id, month, line,
    coalesce(actuals[n], 0) AS actual,
    coalesce(forecasts[n], 0) AS forecast,
    actual - forecast AS variance,
    if(forecast = 0, 0, variance / forecast) AS variance_pct,
    abs(variance) > 5000 AND abs(variance_pct) > 0.10 AS is_material,
    variance * good > 0 AS is_favorable
FROM both_sides, lines
WHERE month > cutoff AND month <= '2026-04-01'
