SELECT * EXCLUDE (is_total, pipeline_id) FROM $sales_figures WHERE is_total
