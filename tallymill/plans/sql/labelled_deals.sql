-- Current deals with the last definitions of their stage and owner.
WITH stages AS (
    SELECT DISTINCT ON (stage_id) * FROM $stage_catalog ORDER BY entry_id DESC, position DESC
),
owners AS (
    SELECT DISTINCT ON (owner_def.owner_id)
        owner_def.owner_id, trim(concat(owner_def.first_name, ' ', owner_def.last_name), ' ') AS full_name
    FROM crm_catalog ORDER BY entry_id DESC
)
SELECT
    d.*,
    if(s.stage_id IS NULL, d.stage_id, s.stage_label) AS stage_label,
    coalesce(s.display_order, 99) AS display_order,
    coalesce(read_double(s.probability), 0) AS stage_probability,
    coalesce(o.full_name, 'Unassigned') AS owner_name
FROM $current_deals d LEFT JOIN stages s ON s.stage_id = d.stage_id LEFT JOIN owners o ON o.owner_id = d.owner_id
