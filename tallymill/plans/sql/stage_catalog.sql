SELECT
    entry_id, (place - 1)::int AS position, pipeline_def.pipeline_id, pipeline_def.pipeline_label, stage.stage_id,
    stage.stage_label,
    coalesce(stage.display_order, 0) AS display_order, coalesce(stage.metadata.probability, '') AS probability
FROM (SELECT *, unnest(pipeline_def.stages) AS stage, generate_subscripts(pipeline_def.stages, 1) AS place
    FROM crm_catalog)
WHERE stage IS NOT NULL
