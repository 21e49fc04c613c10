SELECT
    pipeline_id,
    date_trunc('quarter', close_date)::date AS close_quarter,
    sum(if(is_open AND probability >= 80, amount, 0)) AS commit_amount,
    sum(if(is_open AND probability >= 50 AND probability < 80, amount, 0)) AS best_case_amount,
    sum(if(is_open AND probability < 50, amount, 0)) AS early_amount,
    sum(if(is_open, amount, 0)) AS open_amount,
    sum(if(is_open, weighted, 0)) AS weighted_amount,
    sum(if(is_won, amount, 0)) AS won_amount,
    open_amount / 500000 AS coverage,
    weighted_amount / 500000 AS weighted_coverage
FROM $current_deals
WHERE is_open OR is_won
GROUP BY 1, 2
