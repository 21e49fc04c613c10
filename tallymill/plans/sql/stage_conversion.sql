WITH steps AS (
    SELECT pipeline_id, stage_id,
        lead(stage_id) OVER (PARTITION BY pipeline_id ORDER BY display_order, stage_id) AS next_stage_id
    FROM (SELECT DISTINCT ON (pipeline_id, stage_id) * FROM $stage_catalog ORDER BY entry_id DESC, position DESC)
    WHERE pipeline_id IS NOT NULL AND stage_id IS NOT NULL
),
stays AS (
    SELECT deal_id, pipeline_id, h.stage_id, next_stage_id AS went_to
    FROM $deal_stage_history h JOIN $current_deals USING (deal_id)
)
SELECT
    pipeline_id,
    stage_id,
    next_stage_id,
    count(DISTINCT deal_id) AS entered,
    count(DISTINCT deal_id) FILTER (went_to = next_stage_id) AS advanced,
    advanced / nullif(entered, 0) AS conversion_rate
FROM steps LEFT JOIN stays USING (pipeline_id, stage_id)
WHERE next_stage_id IS NOT NULL
GROUP BY 1, 2, 3
