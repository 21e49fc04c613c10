-- The monthly budget with the code and statement line of each account number as typed.
SELECT * FROM (
    SELECT *, try_cast(left(regexp_replace(account_number, '[^0-9]', '', 'g'), 4) AS int) AS code FROM $load_budget
) JOIN $account_ranges ON code BETWEEN low AND high
