SELECT * EXCLUDE (is_total) FROM $sales_figures WHERE NOT is_total
