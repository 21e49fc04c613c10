SELECT
    entry_id, p.object_type, p.property_name, p.property_label, p.data_type,
    coalesce(p.field_type, '') AS field_type,
    coalesce(p.group_name, '') AS group_name,
    coalesce(p.description, '') AS description,
    coalesce(p.has_unique_value, false) AS has_unique_value,
    coalesce(p.hidden, false) AS hidden,
    coalesce(array_to_string([c.choice_label FOR c IN p.choices IF c.choice_label IS NOT NULL], '; '), '') AS choices
FROM (SELECT entry_id, property_def AS p FROM crm_catalog WHERE property_def IS NOT NULL)
