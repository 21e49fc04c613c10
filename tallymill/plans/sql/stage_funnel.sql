SELECT
    stage_id, stage_label, display_order, stage_probability, count(*) AS deal_count, sum(amount) AS total_amount,
    avg(amount) AS avg_amount, sum(amount * stage_probability / 100) AS weighted_amount
FROM $labelled_deals
WHERE is_open AND stage_id IS NOT NULL
GROUP BY ALL
