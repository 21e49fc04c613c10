WITH quarters AS (
    SELECT
        pipeline_id,
        date_trunc('quarter', close_date)::date AS quarter,
        count(*) FILTER (is_won) AS won_count,
        count(*) FILTER (is_lost) AS lost_count,
        avg(is_won::int) AS win_rate,
        sum(if(is_won, amount, 0)) AS won_amount,
        avg(amount) FILTER (is_won) AS avg_deal_size,
        avg(cycle_days) FILTER (is_won) AS avg_cycle_days
    FROM $current_deals
    WHERE (is_won OR is_lost) AND closed_at IS NOT NULL
    GROUP BY ALL
)
SELECT q.*, p.win_rate AS prior_win_rate
FROM quarters q LEFT JOIN quarters p
    ON p.pipeline_id IS NOT DISTINCT FROM q.pipeline_id AND p.quarter = q.quarter - INTERVAL 3 MONTH
