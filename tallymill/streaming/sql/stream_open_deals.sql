SELECT owner_id, stage_id, count(*) AS open_count, sum(amount) AS open_amount, sum(weighted) AS weighted_amount
FROM $current_deals WHERE is_open
GROUP BY ALL
