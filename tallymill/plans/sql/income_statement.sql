SELECT
    subsidiary_id,
    month,
    -sum(if(code BETWEEN 4000 AND 4299, amount, 0)) AS revenue,
    sum(if(code BETWEEN 5000 AND 5199, amount, 0)) AS cost_of_revenue,
    revenue - cost_of_revenue AS gross_margin,
    gross_margin / nullif(revenue, 0) AS gross_margin_pct,
    sum(if(code BETWEEN 6000 AND 6299, amount, 0)) AS sales_marketing,
    sum(if(code BETWEEN 6300 AND 6599, amount, 0)) AS research,
    sum(if(code BETWEEN 6600 AND 6999, amount, 0)) AS general_admin,
    sales_marketing + research + general_admin AS opex,
    gross_margin - opex AS ebit,
    sum(if(code BETWEEN 7000 AND 7199, amount, 0)) AS other_expense,
    ebit - other_expense AS ebt,
    sum(if(code BETWEEN 8000 AND 8099, amount, 0)) AS tax,
    ebt - tax AS net_income
FROM $posted_lines
GROUP BY subsidiary_id, month
