SELECT * EXCLUDE (is_total, industry) FROM $bridge_by_scope WHERE is_total
