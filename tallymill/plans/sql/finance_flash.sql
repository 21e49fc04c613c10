SELECT
    unnest(['revenue', 'gross_margin_pct', 'opex']) AS metric,
    'financial' AS section,
    unnest([coalesce(sum(revenue), 0), sum(gross_margin) / nullif(sum(revenue), 0), coalesce(sum(opex), 0)]) AS value
FROM $income_statement WHERE month = '2026-04-01'
UNION ALL
SELECT 'ebitda', 'financial', coalesce(sum(ebitda), 0) FROM $ebitda WHERE month = '2026-04-01'
UNION ALL
SELECT 'cash_balance', 'financial', coalesce(sum(amount), 0) FROM $posted_lines
WHERE code BETWEEN 1000 AND 1099 AND month < '2026-05-01'
UNION ALL
SELECT unnest(['ending_arr', 'nrr', 'grr', 'magic_number']), 'saas', unnest([ending_arr, nrr, grr, magic_number])
FROM $unit_economics WHERE period = 'TTM'
UNION ALL
SELECT unnest(['open_amount', 'weighted_amount', 'coverage', 'win_rate']), 'deals',
    unnest([open_amount, weighted_amount, coverage, win_rate])
FROM $deal_report_job
