SELECT
    deal_id, row_number() OVER (ORDER BY closed_at NULLS LAST, deal_id) AS row_no, deal_name, pipeline_id, stage_label,
    owner_name, amount, probability, created_at, closed_at, is_open, is_won, next_step
FROM $labelled_deals
