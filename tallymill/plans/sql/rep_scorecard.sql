SELECT
    owner_id,
    owner_name,
    count(*) FILTER (is_open) AS open_count,
    sum(if(is_open, amount, 0)) AS open_amount,
    sum(if(is_open, weighted, 0)) AS weighted_amount,
    count(*) FILTER (is_won) AS won_count,
    count(*) FILTER (is_lost) AS lost_count,
    sum(if(is_won, amount, 0)) AS won_amount,
    coalesce(won_count / nullif(won_count + lost_count, 0), 0) AS win_rate,
    avg(cycle_days) FILTER (is_won) AS avg_cycle_days
FROM $labelled_deals
WHERE owner_id IS NOT NULL
GROUP BY owner_id, owner_name
