WITH starts AS (
    SELECT subsidiary_id, max(month) AS start, last(revenue ORDER BY month) AS base
    FROM $income_statement WHERE month <= '2026-04-01' GROUP BY subsidiary_id
),
scenarios (scenario, growth, margin) AS (VALUES ('bear', 0.10, 0.65), ('base', 0.20, 0.70), ('bull', 0.30, 0.80))
SELECT
    subsidiary_id,
    scenario,
    (start + to_months(k))::date AS month,
    base * pow(1 + growth, k / 12) AS revenue,
    revenue * margin AS gross_margin,
    revenue * 0.40 AS sales_marketing,
    revenue * 0.20 AS research,
    revenue * 0.15 AS general_admin,
    revenue * (margin - 0.75) AS ebit,
    if(ebit > 0, 0.25 * ebit, 0) AS tax,
    ebit - tax AS net_income
FROM starts, scenarios, range(1, 13) AS ahead (k)
