SELECT *, median(days_idle::double) OVER () AS median_days, days_idle > 2 * median_days AS is_stale
FROM (
    SELECT
        deal_id, deal_name, owner_name, stage_label, amount, closed_at,
        coalesce(floor((epoch_us(TIMESTAMP '2026-05-05') - epoch_us(modified_at)) / 86400e6), 0)::int AS days_idle
    FROM $labelled_deals WHERE is_open
)
