SELECT
    pipeline_id, h.stage_id, count(*) AS stay_count, count(DISTINCT deal_id) AS deal_count,
    median(days::double) AS median_days, avg(days) AS avg_days, max(days) AS max_days
FROM $deal_stage_history h JOIN $current_deals USING (deal_id)
WHERE left_at IS NOT NULL
GROUP BY ALL
