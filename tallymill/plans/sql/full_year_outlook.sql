WITH starts AS (
    SELECT subsidiary_id, max(month) AS start, last(revenue ORDER BY month) AS base
    FROM $income_statement WHERE month <= '2026-04-01' GROUP BY subsidiary_id
),
months AS (
    SELECT subsidiary_id, make_date(2026, n, 1) AS month, base * pow(1.2, date_diff('month', start, month) / 12) AS r
    FROM starts, range(1, 13) AS numbers (n)
)
SELECT
    m.subsidiary_id, m.month, 'actual' AS basis,
    coalesce(revenue, 0)::double AS revenue,
    coalesce(gross_margin, 0)::double AS gross_margin,
    coalesce(sales_marketing, 0)::double AS sales_marketing,
    coalesce(research, 0)::double AS research,
    coalesce(general_admin, 0)::double AS general_admin,
    coalesce(ebit, 0)::double AS ebit,
    coalesce(tax, 0)::double AS tax,
    coalesce(net_income, 0)::double AS net_income
FROM months m LEFT JOIN $income_statement i ON i.subsidiary_id IS NOT DISTINCT FROM m.subsidiary_id AND i.month = m.month
WHERE m.month <= '2026-04-01'
UNION ALL
SELECT
    subsidiary_id, month, 'forecast', r, 0.70 * r, 0.40 * r, 0.20 * r, 0.15 * r,
    -0.05 * r AS ebit, if(ebit > 0, 0.25 * ebit, 0) AS tax, ebit - tax
FROM months WHERE month > '2026-04-01'
