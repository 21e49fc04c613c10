WITH RECURSIVE bank AS (
    SELECT *, row_number() OVER (PARTITION BY subsidiary_id, amount ORDER BY bank_date, bank_id) AS turn
    FROM (
        SELECT transaction_id AS bank_id, subsidiary_id, make_timestamp(epoch_us(created_at))::date AS bank_date,
            sum(if(tran_type = 'VendPymt', -amount, amount)) AS amount
        FROM erp_transactions JOIN transaction_lines USING (transaction_id)
        WHERE tran_type IN ('CustPymt', 'VendPymt') AND is_mainline = 'T' GROUP BY ALL
    )
    WHERE amount <> 0
),
book AS (
    SELECT transaction_id, line_no, subsidiary_id, amount, tran_date AS book_date,
        row_number() OVER (ORDER BY tran_date, transaction_id, line_no) AS item
    FROM $posted_lines WHERE code BETWEEN 1000 AND 1099 AND amount <> 0
),
choices AS MATERIALIZED (
    SELECT bank.subsidiary_id, bank.amount, turn, bank_id, list(item ORDER BY item) AS in_reach
    FROM bank LEFT JOIN book ON book.amount = bank.amount AND book.subsidiary_id IS NOT DISTINCT FROM bank.subsidiary_id
        AND book_date BETWEEN bank_date - 5 AND bank_date
    GROUP BY ALL
),
claims AS (
    SELECT subsidiary_id, amount, turn, bank_id, [in_reach[1]] AS taken FROM choices WHERE turn = 1
    UNION ALL
    SELECT c.subsidiary_id, c.amount, c.turn, c.bank_id,
        list_append(taken, [item FOR item IN in_reach IF NOT list_contains(taken, item)][1])
    FROM claims JOIN choices c ON c.turn = claims.turn + 1
        AND c.amount = claims.amount AND c.subsidiary_id IS NOT DISTINCT FROM claims.subsidiary_id
)
SELECT bank_id, transaction_id, line_no, coalesce(bank.subsidiary_id, book.subsidiary_id) AS subsidiary_id,
    coalesce(bank.amount, book.amount) AS amount, bank_date, book_date,
    CASE WHEN bank_id IS NULL THEN 'book_only' WHEN item IS NULL THEN 'bank_only' ELSE 'matched' END AS status
FROM bank JOIN (SELECT bank_id, taken[-1] AS claimed FROM claims) USING (bank_id) FULL JOIN book ON item = claimed
