SELECT
    subsidiary_id,
    year(month)::int AS year,
    section,
    line_item,
    list_position([
        'Revenue', 'Cost of Revenue', 'Sales & Marketing', 'Research & Development', 'General & Administrative',
        'Other Income/Expense', 'Income Tax'
    ], section) AS section_order,
    sum(if(n = 1, shown, 0)) AS m01, sum(if(n = 2, shown, 0)) AS m02, sum(if(n = 3, shown, 0)) AS m03,
    sum(if(n = 4, shown, 0)) AS m04, sum(if(n = 5, shown, 0)) AS m05, sum(if(n = 6, shown, 0)) AS m06,
    sum(if(n = 7, shown, 0)) AS m07, sum(if(n = 8, shown, 0)) AS m08, sum(if(n = 9, shown, 0)) AS m09,
    sum(if(n = 10, shown, 0)) AS m10, sum(if(n = 11, shown, 0)) AS m11, sum(if(n = 12, shown, 0)) AS m12,
    sum(shown) AS ytd_total
FROM (SELECT *, month(month) AS n, if(section = 'Revenue', -amount, amount) AS shown FROM $posted_lines WHERE in_pl)
GROUP BY ALL
