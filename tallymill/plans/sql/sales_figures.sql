-- The sales summary of all deals (is_total) and of each sales process.
SELECT
    grouping(pipeline_id) = 1 AS is_total,
    pipeline_id,
    count(*) FILTER (is_open) AS open_count,
    coalesce(sum(amount) FILTER (is_open), 0) AS open_amount,
    coalesce(sum(weighted) FILTER (is_open), 0) AS weighted_amount,
    coalesce(sum(amount) FILTER (is_open AND probability >= 80), 0) AS commit_amount,
    coalesce(sum(amount) FILTER (is_open AND probability >= 50 AND probability < 80), 0) AS best_case_amount,
    coalesce(sum(amount) FILTER (is_open AND probability < 50), 0) AS early_amount,
    coalesce(sum(amount) FILTER (is_won), 0) AS won_amount,
    coalesce(avg(amount) FILTER (is_won), 0) AS avg_deal_size,
    coalesce(avg(cycle_days) FILTER (is_won), 0) AS avg_cycle_days,
    coalesce(avg(is_won::int) FILTER (is_won OR is_lost), 0) AS win_rate,
    if(avg_cycle_days > 0, open_count * win_rate * avg_deal_size / avg_cycle_days, 0) AS velocity,
    500000::decimal(38, 2) AS quota,
    open_amount / quota AS coverage
FROM $current_deals
GROUP BY ROLLUP (pipeline_id)
