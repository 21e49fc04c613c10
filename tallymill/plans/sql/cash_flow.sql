WITH moved AS (
    SELECT
        subsidiary_id,
        month,
        sum(if(code BETWEEN 1100 AND 1499 OR code BETWEEN 2000 AND 2299, amount, 0)) AS current_items,
        sum(if(code BETWEEN 1500 AND 1699, amount, 0)) AS fixed_assets,
        sum(if(code BETWEEN 1700 AND 1799, amount, 0)) AS intangibles,
        sum(if(code BETWEEN 1800 AND 1899, amount, 0)) AS other_assets,
        sum(if(code BETWEEN 2300 AND 2399 OR code BETWEEN 2500 AND 2699, amount, 0)) AS loans,
        sum(if(code BETWEEN 3000 AND 3149 OR code BETWEEN 3200 AND 3249, amount, 0)) AS capital,
        sum(if(code BETWEEN 1000 AND 1099, amount, 0)) AS cash_movement,
        sum(if(section = 'Unmapped', amount, 0)) AS unmapped
    FROM $posted_lines GROUP BY ALL
)
SELECT
    e.subsidiary_id,
    e.month,
    net_income,
    depreciation + amortization + stock_compensation AS non_cash,
    -current_items AS working_capital,
    net_income + non_cash + working_capital AS operating,
    -fixed_assets - depreciation AS capital_spend,
    -intangibles - amortization AS capitalized_software,
    capital_spend + capitalized_software - other_assets AS investing,
    -loans AS debt,
    -capital - stock_compensation AS equity,
    debt + equity AS financing,
    operating + investing + financing AS net_change,
    cash_movement,
    unmapped
FROM $ebitda e JOIN moved m ON m.subsidiary_id IS NOT DISTINCT FROM e.subsidiary_id AND m.month = e.month
