SELECT deal_id, deal_name, amount, probability, stage_id, owner_id, closed_at
FROM $current_deals
WHERE (is_open AND amount >= 25000 AND probability >= 50)
    OR (is_won AND (owner_id IS NULL OR owner_id = ''))
    OR (is_open AND close_date < '2026-05-05' AND contains(lower(deal_name), 'add-on'))
