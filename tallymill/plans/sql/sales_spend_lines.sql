-- Detail lines of bills, journals and expense reports that are charged to a sales department.
SELECT subsidiary_id, date_trunc('month', tran_date)::date AS month, coalesce(amount, 0) AS amount
FROM transaction_lines JOIN erp_transactions USING (transaction_id) JOIN org_units ON unit_id = department_id
WHERE is_mainline = 'F' AND tran_type IN ('VendBill', 'Journal',
    'ExpRept') AND kind = 'department' AND unit_name ILIKE '%sales%'
