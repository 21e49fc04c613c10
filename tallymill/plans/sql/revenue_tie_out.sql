SELECT * FROM (
    SELECT
        transaction_id,
        customer_id,
        tran_date,
        billed_amount,
        posted_amount,
        billed_amount - posted_amount AS difference,
        if(transaction_id IN (SELECT transaction_id FROM ledger_lines), 'amount_differs', 'not_posted') AS reason
    FROM (
        SELECT
            *,
            (SELECT coalesce(sum(amount), 0) FROM transaction_lines l
             WHERE l.transaction_id = t.transaction_id AND is_mainline = 'F') AS billed_amount,
            (SELECT coalesce(-sum(amount), 0) FROM ledger_lines l JOIN $classify_accounts USING (account_id)
             WHERE l.transaction_id = t.transaction_id AND code BETWEEN 4000 AND 4299) AS posted_amount
        FROM erp_transactions t
        WHERE tran_type = 'CustInvc'
    )
)
WHERE difference <> 0
