SELECT
    subsidiary_id,
    month,
    CASE
        WHEN account_name ILIKE '%depr%' THEN 'depreciation'
        WHEN account_name ILIKE '%amort%' THEN 'amortization'
        WHEN regexp_matches(lower(account_name), 'stock comp|sbc|stock-based') THEN 'stock_compensation'
        WHEN code BETWEEN 7000 AND 7099 THEN 'net_interest'
        WHEN code BETWEEN 8000 AND 8099 THEN 'tax'
    END AS addback,
    account_id,
    account_number,
    account_name,
    sum(amount) AS amount
FROM $posted_lines
WHERE in_pl AND addback IS NOT NULL
GROUP BY ALL
