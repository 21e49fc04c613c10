WITH bridge AS (
    SELECT
        count(*) AS months,
        coalesce(last(ending_arr ORDER BY month), 0) AS ending_arr,
        coalesce(sum(new_arr), 0) AS new_arr,
        coalesce(sum(expansion_arr), 0) AS expansion_arr,
        sum(contraction_arr + churned_arr) AS lost,
        nullif(if(count(*) = 1, 1, list(beginning_arr ORDER BY month)[2]), 0) AS base
    FROM $arr_waterfall WHERE month IS NOT NULL
),
selling AS (SELECT abs(coalesce(sum(net_amount), 0)) AS spend FROM $sm_spend
    WHERE month BETWEEN '2025-05-01' AND '2026-04-01')
SELECT
    ending_arr,
    ((ending_arr * 100)::hugeint // 12)::decimal(36, 0) * 0.01 AS mrr,
    new_arr,
    expansion_arr,
    coalesce((base - lost) / base, 0) AS grr,
    coalesce((base + expansion_arr - lost) / base, 0) AS nrr,
    spend,
    if(months = 0, 0, coalesce((ending_arr - 1) / nullif(spend, 0), 0)) AS magic_number,
    coalesce((new_arr + expansion_arr) * 0.7 / nullif(lost, 0), 0) AS ltv,
    coalesce(ltv / nullif(spend, 0), 0) AS ltv_cac,
    coalesce(spend / nullif(mrr * 0.7, 0), 0) AS payback_months,
    win_rate,
    avg_cycle_days,
    avg_deal_size
FROM bridge, selling, $deal_report_job
