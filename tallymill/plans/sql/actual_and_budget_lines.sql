-- P&L postings and P&L budget amounts in one list.
SELECT month, account_number, department_id, section, line_item, amount AS booked, 0 AS planned FROM $posted_lines
WHERE in_pl
UNION ALL
SELECT month, account_number, department_id, section, line_item, 0, amount FROM $classified_budget WHERE code >= 4000
