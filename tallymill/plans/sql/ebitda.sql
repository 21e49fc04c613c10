SELECT
    i.subsidiary_id,
    i.month,
    i.net_income,
    sum(if(addback = 'depreciation', amount, 0)) AS depreciation,
    sum(if(addback = 'amortization', amount, 0)) AS amortization,
    sum(if(addback = 'stock_compensation', amount, 0)) AS stock_compensation,
    sum(if(addback = 'net_interest', amount, 0)) AS net_interest,
    sum(if(addback = 'tax', amount, 0)) AS tax,
    i.net_income + coalesce(sum(amount), 0) AS ebitda
FROM $income_statement i
LEFT JOIN $ebitda_addbacks a ON a.subsidiary_id IS NOT DISTINCT FROM i.subsidiary_id AND a.month = i.month
GROUP BY i.subsidiary_id, i.month, i.net_income
