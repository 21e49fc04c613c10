SELECT priority, NULL::varchar AS account_number, low, high, rules.section, rules.line_item,
    count(account_id) AS account_count, coalesce(sum(n), 0)::bigint AS line_count, coalesce(sum(net), 0) AS amount,
    CASE WHEN priority IS NULL THEN 'unmapped' WHEN account_count = 0 THEN 'places_nothing'
        WHEN line_count = 0 THEN 'no_postings' ELSE 'in_use' END AS status
FROM (SELECT *, row_number() OVER () AS priority FROM $account_ranges) rules
FULL JOIN (SELECT account_id, code FROM $classify_accounts) ON code BETWEEN low AND high
LEFT JOIN (SELECT account_id, count(*) AS n, sum(amount) AS net FROM $posted_lines GROUP BY ALL) USING (account_id)
GROUP BY 1, 2, 3, 4, 5, 6
