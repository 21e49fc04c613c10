WITH entries AS (
    SELECT deal_id, entry.stage_id, entry.entered_at,
        row_number() OVER (PARTITION BY deal_id ORDER BY entry.entered_at, place DESC) AS n
    FROM (SELECT deal_id, unnest(stage_history) AS entry, generate_subscripts(stage_history, 1) AS place
        FROM $current_deals)
    WHERE entry.stage_id IS NOT NULL AND entry.entered_at IS NOT NULL
)
SELECT
    deal_id,
    (row_number() OVER deal)::int AS stay_no,
    stage_id,
    entered_at,
    lead(entered_at) OVER deal AS left_at,
    lead(stage_id) OVER deal AS next_stage_id,
    floor((epoch_us(left_at) - epoch_us(entered_at)) / 86400e6)::int AS days
FROM entries e
WHERE NOT EXISTS (FROM entries p WHERE p.deal_id = e.deal_id AND p.n = e.n - 1 AND p.stage_id = e.stage_id)
WINDOW deal AS (PARTITION BY deal_id ORDER BY n)
