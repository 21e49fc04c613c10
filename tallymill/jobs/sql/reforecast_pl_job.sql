WITH scenarios (scenario, growth, margin) AS (VALUES ('bear', 0.10, 0.65), ('base', 0.20, 0.70), ('bull', 0.30, 0.80)),
lines (line, low, high, side) AS (
    VALUES ('revenue', 4000, 4299, -1), ('cost_of_revenue', 5000, 5199, 1), ('gross_margin', 4000, 5199, -1),
        ('sales_marketing', 6000, 6299, 1), ('research', 6300, 6599, 1), ('general_admin', 6600, 6999, 1),
        ('opex', 6000, 6999, 1), ('ebit', 4000, 6999, -1), ('other_expense', 7000, 7199, 1), ('ebt', 4000, 7199, -1),
        ('tax', 8000, 8099, 1), ('net_income', 4000, 8099, -1)
),
grown AS (
    SELECT
        scenario, margin, m.month, m.basis,
        april.revenue * pow(1 + growth, (month(m.month) - 4) / 12) + m.deal_revenue AS r, r * (margin - 0.75) AS profit
    FROM scenarios, $reforecast_job m, $reforecast_job april
    WHERE april.month = '2026-04-01'
),
cells AS (
    SELECT
        scenario, line, g.month, basis,
        CASE
            WHEN basis = 'actual' THEN (SELECT side * coalesce(sum(amount), 0)::double FROM $posted_lines p
                WHERE p.month = g.month AND in_pl AND code BETWEEN l.low AND l.high)
            WHEN line = 'revenue' THEN r WHEN line = 'cost_of_revenue' THEN r * (1 - margin)
            WHEN line = 'gross_margin' THEN r * margin WHEN line = 'sales_marketing' THEN r * 0.40
            WHEN line = 'research' THEN r * 0.20 WHEN line = 'general_admin' THEN r * 0.15
            WHEN line = 'opex' THEN r * 0.75 WHEN line = 'other_expense' THEN 0 WHEN line IN ('ebit', 'ebt') THEN profit
            WHEN line = 'tax' THEN 0.25 * greatest(profit, 0) ELSE least(profit, 0.75 * profit)
        END AS figure,
        (SELECT side * coalesce(sum(amount), 0) FROM $classified_budget b
            WHERE b.month = g.month AND code BETWEEN l.low AND l.high) AS planned
    FROM grown g, lines l
)
SELECT
    scenario, line, month, if(month IS NULL, 'year', min(cells.basis)) AS basis,
    sum(figure) AS amount, sum(planned) AS budget, amount - budget AS variance
FROM cells
GROUP BY scenario, line, ROLLUP (month)
