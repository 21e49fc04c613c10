WITH deferred AS (
    SELECT
        subsidiary_id, month AS posted_in, amount, tran_type = 'CustInvc' AS is_invoice,
        transaction_id IN (SELECT transaction_id FROM $posted_lines WHERE code BETWEEN 4000 AND 4299 AND amount < 0) AS earns
    FROM $posted_lines WHERE code BETWEEN 2200 AND 2299
)
SELECT
    subsidiary_id,
    month,
    -sum(if(posted_in < month, amount, 0)) AS opening_balance,
    -sum(if(posted_in = month AND is_invoice, amount, 0)) AS invoiced,
    -sum(if(posted_in = month AND NOT is_invoice AND amount < 0, amount, 0)) AS other_additions,
    sum(if(posted_in = month AND NOT is_invoice AND amount > 0 AND earns, amount, 0)) AS recognized,
    sum(if(posted_in = month AND NOT is_invoice AND amount > 0 AND NOT earns, amount, 0)) AS other_reductions,
    -sum(amount) AS closing_balance
FROM deferred JOIN $closed_months ON posted_in <= month
GROUP BY 1, 2
