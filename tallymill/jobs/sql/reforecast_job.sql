WITH months AS (
    SELECT
        m.month,
        month(m.month) - 4 AS k,
        (SELECT coalesce(sum(revenue), 0) FROM $income_statement i
            WHERE i.month = least(m.month, DATE '2026-04-01')) AS booked,
        (SELECT coalesce(sum(net_income), 0) FROM $income_statement i WHERE i.month = m.month) AS earned,
        (SELECT coalesce(sum(weighted), 0) / 12 FROM $current_deals
            WHERE is_open AND close_date <= last_day(m.month)) AS expected,
        (SELECT coalesce(-sum(amount), 0) FROM $classified_budget b
            WHERE b.month = m.month AND code BETWEEN 4000 AND 4299) AS budget_revenue,
        (SELECT coalesce(-sum(amount), 0) FROM $classified_budget b
            WHERE b.month = m.month AND code >= 4000) AS budget_net_income
    FROM (SELECT make_date(2026, n, 1) AS month FROM range(1, 13) AS numbers (n)) m
)
SELECT
    month,
    if(k > 0, 'forecast', 'actual') AS basis,
    if(k > 0, booked * pow(1.2, k / 12) + expected, booked) AS revenue,
    if(k > 0, expected, 0) AS deal_revenue,
    if(k > 0, -0.05 * revenue * if(revenue < 0, 0.75, 1), earned) AS net_income,
    budget_revenue,
    budget_net_income,
    revenue - budget_revenue AS revenue_variance,
    net_income - budget_net_income AS net_income_variance
FROM months
