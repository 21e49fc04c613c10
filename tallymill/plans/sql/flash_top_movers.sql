WITH amounts AS (
    SELECT 'account' AS area, account_id::varchar AS entity, month, amount FROM $posted_lines WHERE in_pl
    UNION ALL SELECT 'customer', customer_id::varchar, month, arr FROM $recurring_revenue
    UNION ALL SELECT 'owner', owner_id, date_trunc('month', close_date)::date, amount FROM $current_deals
    WHERE is_won AND owner_id IS NOT NULL
),
changes AS (
    SELECT
        area, entity, sum(if(month = '2026-03-01', amount, 0)) AS prior_value,
        sum(if(month = '2026-04-01', amount, 0)) AS current_value, current_value - prior_value AS change
    FROM amounts GROUP BY area, entity
)
SELECT area, (row_number() OVER (PARTITION BY area ORDER BY abs(change) DESC, entity))::int AS place, * EXCLUDE (area)
FROM changes WHERE change <> 0
QUALIFY place <= 3
