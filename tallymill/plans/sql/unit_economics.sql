SELECT * EXCLUDE (is_total, subsidiary_id) FROM $economics_by_scope WHERE is_total
