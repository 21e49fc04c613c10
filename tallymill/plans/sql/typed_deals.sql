SELECT * EXCLUDE (next_step, stage_history, weighted, close_date, cycle_days) FROM $current_deals
