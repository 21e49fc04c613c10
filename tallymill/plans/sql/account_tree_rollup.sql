WITH RECURSIVE family (head, member) AS (
    SELECT account_id, account_id FROM gl_accounts
    UNION
    SELECT head, account_id FROM family JOIN gl_accounts ON parent_id = member
)
SELECT
    head AS account_id, month,
    sum(if(member = head, amount, 0)) AS own_amount, sum(amount) AS total_amount,
    count(DISTINCT member) AS posting_accounts
FROM family JOIN $posted_lines p ON p.account_id = member
GROUP BY ALL
