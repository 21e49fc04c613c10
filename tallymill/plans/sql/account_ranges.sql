-- The standard chart: inclusive code ranges with their section and line.
SELECT * FROM (VALUES
    (4000, 4099, 'Revenue', 'Subscription Revenue'),
    (4100, 4199, 'Revenue', 'Professional Services'),
    (4200, 4299, 'Revenue', 'Other Revenue'),
    (5000, 5049, 'Cost of Revenue', 'Hosting & Infrastructure'),
    (5050, 5099, 'Cost of Revenue', 'Support Personnel'),
    (5100, 5199, 'Cost of Revenue', 'Other COGS'),
    (6000, 6299, 'Sales & Marketing', 'S&M Expenses'),
    (6300, 6599, 'Research & Development', 'R&D Expenses'),
    (6600, 6999, 'General & Administrative', 'G&A Expenses'),
    (7000, 7049, 'Other Income/Expense', 'Interest Income'),
    (7050, 7099, 'Other Income/Expense', 'Interest Expense'),
    (7100, 7199, 'Other Income/Expense', 'Other'),
    (8000, 8099, 'Income Tax', 'Tax Expense'),
    (1000, 1099, 'Current Assets', 'Cash & Equivalents'),
    (1100, 1199, 'Current Assets', 'Accounts Receivable'),
    (1200, 1299, 'Current Assets', 'Prepaid Expenses'),
    (1300, 1499, 'Current Assets', 'Other Current Assets'),
    (1500, 1599, 'Fixed Assets', 'Property & Equipment'),
    (1600, 1699, 'Fixed Assets', 'Accumulated Depreciation'),
    (1700, 1799, 'Long-Term Assets', 'Intangible Assets'),
    (1800, 1899, 'Long-Term Assets', 'Other LT Assets'),
    (2000, 2099, 'Current Liabilities', 'Accounts Payable'),
    (2100, 2199, 'Current Liabilities', 'Accrued Liabilities'),
    (2200, 2299, 'Current Liabilities', 'Deferred Revenue'),
    (2300, 2399, 'Current Liabilities', 'Current Debt'),
    (2500, 2599, 'Long-Term Liabilities', 'Long-Term Debt'),
    (2600, 2699, 'Long-Term Liabilities', 'Other LT Liabilities'),
    (3000, 3049, 'Equity', 'Common Stock'),
    (3050, 3099, 'Equity', 'APIC'),
    (3100, 3149, 'Equity', 'Retained Earnings'),
    (3200, 3249, 'Equity', 'Treasury Stock')
) AS ranges (low, high, section, line_item)
