WITH metrics AS (
    SELECT
        period,
        unnest(['ending_arr', 'active_customers', 'grr', 'nrr', 'magic_number', 'ltv_cac', 'cac',
            'payback_months']) AS metric,
        unnest([ending_arr::double, active_customers, grr, nrr, magic_number, ltv_cac, cac, payback_months]) AS value
    FROM $unit_economics
)
SELECT
    metric,
    c.value AS current_value,
    p.value AS prior_value,
    c.value - p.value AS change,
    change / nullif(abs(p.value), 0) AS change_pct,
    CASE sign(if(metric IN ('cac', 'payback_months'), -change, change))
        WHEN 1 THEN 'improved' WHEN -1 THEN 'declined' WHEN 0 THEN 'flat'
    END AS trend
FROM metrics c JOIN metrics p USING (metric)
WHERE c.period = 'TTM' AND p.period = 'prior TTM'
