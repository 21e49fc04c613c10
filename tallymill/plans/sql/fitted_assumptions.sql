SELECT
    subsidiary_id,
    count(*)::int AS months_used,
    if(count(*) > 1, exp(12 * regr_slope(ln(revenue), datediff('month', DATE '2025-05-01', month))) - 1,
        NULL) AS growth,
    sum(gross_margin) / sum(revenue) AS gross_margin_pct,
    sum(sales_marketing) / sum(revenue) AS sm_pct,
    sum(research) / sum(revenue) AS rd_pct,
    sum(general_admin) / sum(revenue) AS ga_pct,
    if(sum(ebt) > 0, sum(tax) / sum(ebt), NULL) AS tax_rate
FROM $income_statement
WHERE month BETWEEN '2025-05-01' AND '2026-04-01' AND revenue > 0
GROUP BY subsidiary_id
