SELECT account_id, code, coalesce(section, 'Unmapped') AS section, coalesce(line_item, account_name) AS line_item
FROM (SELECT *, try_cast(left(regexp_replace(account_number, '[^0-9]', '', 'g'), 4) AS int) AS code FROM gl_accounts)
LEFT JOIN $account_ranges ON code BETWEEN low AND high
