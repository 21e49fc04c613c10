SELECT * EXCLUDE (is_total) FROM $bridge_by_scope WHERE NOT is_total
