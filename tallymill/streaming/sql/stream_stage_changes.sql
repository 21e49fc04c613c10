SELECT DISTINCT deal_id, entry.stage_id, entry.entered_at
FROM (SELECT deal_id, unnest(stage_history) AS entry FROM crm_deals)
WHERE entry.stage_id IS NOT NULL AND entry.entered_at IS NOT NULL
