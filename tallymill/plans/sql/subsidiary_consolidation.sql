WITH RECURSIVE family (head, member) AS (
    SELECT unit_id, unit_id FROM org_units WHERE kind = 'subsidiary'
    UNION
    SELECT head, unit_id FROM family JOIN org_units ON parent_id = member AND kind = 'subsidiary'
)
SELECT
    head AS subsidiary_id,
    month,
    count(*) AS reporting_entities,
    sum(i.revenue) AS revenue,
    sum(i.gross_margin) AS gross_margin,
    sum(i.gross_margin) / nullif(sum(i.revenue), 0) AS gross_margin_pct,
    sum(i.opex) AS opex,
    sum(i.net_income) AS net_income
FROM family JOIN $income_statement i ON i.subsidiary_id = member
GROUP BY ALL
