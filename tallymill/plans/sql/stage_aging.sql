SELECT *, median(days_in_stage::double) OVER (PARTITION BY stage_id) AS stage_median_days,
    days_in_stage > 2 * stage_median_days AS is_stale
FROM (
    SELECT
        deal_id, h.stage_id, owner_id, amount, entered_at,
        floor((epoch_us(TIMESTAMP '2026-05-05') - epoch_us(entered_at)) / 86400e6)::int AS days_in_stage
    FROM $deal_stage_history h JOIN $current_deals USING (deal_id)
    WHERE is_open AND left_at IS NULL
)
